"""Label the prediction cohort by anomaly score relative to the reported accounts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mulescope.jobs.outcome import JobResult
from mulescope.models.isolation_forest import (
    DEFAULT_FOREST,
    ForestSettings,
    IsolationForest,
)
from mulescope.models.one_class import OneClassDetector
from mulescope.operators.cohorts import (
    ALERT,
    PREDICT,
    union_cohorts,
    get_predict_members,
)
from mulescope.operators.contamination import (
    LEVELS,
    flag_at_levels,
    flag_summary,
    score_thresholds,
)
from mulescope.operators.pooled import pooled_profile
from mulescope.plans.scratch import materialize
from mulescope.schemas import POOLED_FEATURES
from mulescope.sources.csv_tables import write_csv
from mulescope.sources.inputs import InputTables
from mulescope.sources.outputs import write_submission
from mulescope.sources.store import Store

PROFILES = "profiles.csv"
SUBMISSIONS = "submissions.csv"
MODEL = "detector"


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    flag_inliers: bool = False,
    keep_missing: bool = False,
    day_range: tuple[int, int] | None = None,
    levels: Sequence[int] = LEVELS,
    trees: int = DEFAULT_FOREST.trees,
    seed: int = DEFAULT_FOREST.seed,
) -> JobResult:
    """Fit an isolation forest on reported accounts and write a submission per contamination level.

    Label 1 marks outliers relative to the reported accounts, or inliers with ``flag_inliers``.
    Prediction accounts with no usable transfers are omitted, unless ``keep_missing`` is set, in
    which case they get label 0 and a null score.
    """
    inputs = InputTables(spark, input_dir)
    members = union_cohorts(inputs.alerts, inputs.predict)
    profiles = materialize(pooled_profile(inputs.ledger, members, day_range=day_range))
    is_alert = F.col("cohort") == ALERT

    settings = ForestSettings(trees=trees, seed=seed)
    forest = IsolationForest.fit(
        profiles.filter(is_alert), POOLED_FEATURES, settings=settings
    )
    scores = forest.score(profiles).select("cohort", "acct", "score")
    scores = materialize(
        _add_unprofiled_accounts(scores, inputs.predict) if keep_missing else scores
    )
    detector = OneClassDetector(
        forest, score_thresholds(scores.filter(is_alert), levels)
    )
    labels = flag_at_levels(scores, detector.thresholds, flag_inliers).fillna(
        0, ["label"]
    )
    predictions = labels.filter(F.col("cohort") == PREDICT)

    export_profiles = profiles.selectExpr("cohort", *POOLED_FEATURES, "acct")
    write_csv(export_profiles, f"{output_dir}/{PROFILES}", ["cohort"])
    write_submission(predictions, f"{output_dir}/{SUBMISSIONS}")
    with Store(spark, f"{output_dir}/{MODEL}").transaction() as transaction:
        detector.save(transaction)

    level_summaries = sorted(flag_summary(predictions, ["level"]).collect())
    return JobResult(
        labels.select(
            "cohort", "acct", "level", "contamination", "score", "threshold", "label"
        ),
        {"levels": [row.asDict() for row in level_summaries]},
    )


def _add_unprofiled_accounts(scores: DataFrame, predict: DataFrame) -> DataFrame:
    predict_accounts = get_predict_members(predict).selectExpr(
        "cohort", "account AS acct"
    )
    return scores.join(predict_accounts, ["cohort", "acct"], "full")
