"""DuckDB SQL for the queries in ``evaluation``."""

from collections.abc import Sequence

from mulescope.schemas import DIRECTIONAL_FEATURES, SHARE_FEATURES


def unpivot_features_sql(table: str, features: Sequence[str], id_columns: str) -> str:
    """Build SQL to unpivot features into ``feature``/``value`` rows, filling NULL and NaN with 0."""
    values = ", ".join(f"{name}::DOUBLE" for name in features)
    return f"""
    SELECT * REPLACE (if(value IS NULL OR isnan(value), 0, value) AS value)
    FROM (
        SELECT {id_columns}, unnest({list(features)}) AS feature, unnest([{values}]) AS value
        FROM {table}
    )
    """


def _auc_sql(scores: str, group_keys: str) -> str:
    """Build SQL to compute ROC AUC per group using the rank-sum (Mann-Whitney U) formula."""
    return f"""
    SELECT {group_keys}, positives, negatives,
        (rank_sum - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
    FROM (
        SELECT {group_keys}, count(*) FILTER (label = 1) AS positives,
            count(*) FILTER (label != 1) AS negatives, sum(mid_rank) FILTER (label = 1) AS rank_sum
        FROM (
            SELECT *, rank() OVER (PARTITION BY {group_keys} ORDER BY value)
                + (count(*) OVER (PARTITION BY {group_keys}, value) - 1) / 2 AS mid_rank
            FROM {scores}
        )
        GROUP BY ALL
    )
    """


def _threshold_metrics_sql(scores: str, group_keys: str) -> str:
    return f"""
    SELECT *, if(
        max(f1) OVER (PARTITION BY {group_keys}) > 0,
        row_number() OVER (PARTITION BY {group_keys} ORDER BY f1 DESC, threshold) = 1,
        threshold = 0.5) AS is_best
    FROM (
        SELECT *, coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
            coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
            coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
        FROM (
            SELECT {group_keys}, threshold,
                count(*) FILTER (value >= threshold AND label = 1) AS tp,
                count(*) FILTER (value >= threshold AND label != 1) AS fp,
                count(*) FILTER (value < threshold AND label = 1) AS fn
            FROM (SELECT *, unnest(range(10, 100, 5)) / 100 AS threshold FROM {scores})
            GROUP BY ALL
        )
    )
    """


LABELLED_CELLS = unpivot_features_sql(
    "train_features", DIRECTIONAL_FEATURES, "account, label"
)


def _scores_sql(features: Sequence[str]) -> str:
    """Build a subquery of unpivoted feature values and their labels.

    One NULL placeholder row per feature keeps that feature in the result when the table is
    empty, without affecting the metrics.
    """
    return f"""(
        {unpivot_features_sql("train_features", features, "label")}
        UNION ALL BY NAME SELECT unnest({list(features)}) AS feature
    )"""


FEATURE_AUC = _auc_sql(_scores_sql(DIRECTIONAL_FEATURES), "feature")

THRESHOLD_METRICS = _threshold_metrics_sql(_scores_sql(SHARE_FEATURES), "feature")

CONTAMINATION_SWEEP = f"""
WITH cells AS ({LABELLED_CELLS}),
sorted AS (
    SELECT feature, list(value ORDER BY value) AS v, unnest([15, 20, 25, 30, 35]) AS percent
    FROM cells WHERE label = 1 GROUP BY feature
), placed AS (
    SELECT *, (len(v) - 1) * (100 - percent) // 100 + 1 AS i,
        (len(v) - 1) * (100 - percent) % 100 / 100 AS fraction
    FROM sorted
), levels AS (
    SELECT feature, percent, v[i] + coalesce(v[i + 1] - v[i], 0) * fraction AS threshold FROM placed
)
SELECT feature, percent::VARCHAR AS level, percent / 100 AS contamination, threshold,
    count(value) AS scored, count(*) FILTER (value > threshold) AS flagged,
    100 * flagged / nullif(scored, 0) AS flagged_pct
FROM levels LEFT JOIN (FROM cells WHERE label != 1) USING (feature)
GROUP BY feature, percent, threshold
"""

CLASS_BALANCE = """
WITH whole AS (
    SELECT count(*) AS n, count(*) FILTER (label = 1) AS p, (count(*) + 4) // 5 AS v
    FROM train_features
), quota AS (
    SELECT *, coalesce(floor(v * p / nullif(n, 0) + 0.5), 0)::BIGINT AS vp FROM whole
), parts AS (
    SELECT n, unnest(['all', 'train', 'validation']) AS split, unnest([n, n - v, v]) AS accounts,
        unnest([p, p - vp, vp]) AS positives
    FROM quota
)
SELECT split, accounts, accounts / nullif(n, 0) AS share, positives,
    accounts - positives AS negatives, positives / nullif(accounts, 0) AS positive_rate,
    CASE WHEN split = 'train' THEN negatives / (positives + 1e-10) END AS positive_weight
FROM parts
"""

FEATURE_PREFIXES = f"""
SELECT model, (row_number() OVER so_far)::INT AS n_features, feature, importance,
    list(feature) OVER so_far AS features
FROM (
    FROM feature_ranking
    WHERE model IN ('depthwise', 'leaf_capped') AND feature IN {DIRECTIONAL_FEATURES}
        AND importance > 0 AND NOT isnan(importance)
    QUALIFY row_no = min(row_no) OVER (PARTITION BY model, feature)
)
WINDOW so_far AS (PARTITION BY model ORDER BY row_no)
"""

SELECTION_MATRIX = f"""
WITH chosen AS (
    SELECT feature, min(n_features + if(model = 'depthwise', 0, 100)) AS place
    FROM ({FEATURE_PREFIXES}) GROUP BY feature
)
SELECT account, label,
    coalesce(list(feature ORDER BY place) FILTER (place > 0), []) AS features,
    coalesce(list(value ORDER BY place) FILTER (place > 0), []) AS feature_values
FROM ({LABELLED_CELLS}) LEFT JOIN chosen USING (feature)
GROUP BY account, label
"""

BASELINE_PREFIX_SWEEP = f"""
WITH prefixes AS ({FEATURE_PREFIXES}),
standings AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS standing,
        count(*) OVER (PARTITION BY feature) AS n
    FROM ({LABELLED_CELLS})
), scores AS (
    SELECT model, n_features, label,
        sum(standing) OVER (PARTITION BY model, account ORDER BY n_features)
            / (n_features * n) AS value
    FROM standings JOIN prefixes USING (feature)
)
SELECT model, n_features, features, auc, threshold AS best_threshold, "precision", recall, f1,
    row_number() OVER (PARTITION BY model ORDER BY f1 DESC, n_features) = 1 AS is_best
FROM prefixes
JOIN ({_auc_sql("scores", "model, n_features")}) USING (model, n_features)
JOIN (FROM ({_threshold_metrics_sql("scores", "model, n_features")}) WHERE is_best)
    USING (model, n_features)
"""

_CURVES = ", ".join(
    f"""max("{metric}") FILTER (model = '{model}') AS {model}_{metric}"""
    for model in ("depthwise", "leaf_capped")
    for metric in ("f1", "auc", "precision", "recall")
)

COMPARISON_CURVES = f"""
SELECT n_features, {_CURVES},
    bool_or(is_best AND model = 'depthwise') AS depthwise_best,
    bool_or(is_best AND model = 'leaf_capped') AS leaf_capped_best
FROM ({BASELINE_PREFIX_SWEEP}) GROUP BY n_features
"""

BEST_FEATURE_LIST = f"""
SELECT model, unnest(range(1, n_features + 1))::INT AS rank, unnest(features) AS feature,
    n_features, f1, is_winner, margin
FROM (
    SELECT *, row_number() OVER (ORDER BY f1 DESC, model = 'depthwise') = 1 AS is_winner,
        CASE WHEN count(*) OVER () = 2 THEN max(f1) OVER () - min(f1) OVER () END AS margin
    FROM ({BASELINE_PREFIX_SWEEP}) WHERE is_best
)
"""

FEATURE_CORRELATIONS = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY feature ORDER BY value)
        + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mid_rank
    FROM ({LABELLED_CELLS})
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
    nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS pearson,
    nullif(corr(a.mid_rank, b.mid_rank), 'NaN'::DOUBLE) AS spearman
FROM ranked a JOIN ranked b ON a.account = b.account AND a.feature < b.feature
GROUP BY ALL
"""
