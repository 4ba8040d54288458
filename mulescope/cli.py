"""Command-line interface: ``python -m mulescope JOB INPUT_DIR OUTPUT_DIR``."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from mulescope.errors import NotEnoughData
from mulescope.jobs import (
    backtest,
    loading,
    one_class,
    prediction,
    profiles,
    rescoring,
    selection,
    sensitivity,
    submission,
    training_set,
    watching,
)
from mulescope.plans.scratch import temporary_scratch
from mulescope.schemas import MODELS
from mulescope.session import get_job_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Omitted options use the job's defaults."""
    parser = argparse.ArgumentParser(
        "mulescope",
        description="Find suspicious accounts in a ledger of money transfers.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")

    def add_job(name: str, job: Callable) -> Callable:
        summary = job.__doc__.splitlines()[0]
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=job.__doc__,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "input_dir", help="folder of input tables, as CSV or Parquet"
        )
        subparser.add_argument("output_dir", help="folder for the results")
        subparser.set_defaults(job=job)
        return subparser.add_argument

    add_option = add_job("build-training-set", training_set.run)
    add_option(
        "--corrected",
        action="store_true",
        help="use true first days and all active days",
    )

    add_option = add_job("detect-one-class", one_class.run)
    add_option(
        "--flag-inliers",
        action="store_true",
        help="label 1 means like the reported accounts",
    )
    add_option(
        "--keep-missing",
        action="store_true",
        help="give label 0 to accounts without history",
    )
    add_option(
        "--day-range",
        type=int,
        nargs=2,
        metavar=("FIRST", "LAST"),
        help="use only these days",
    )
    add_option(
        "--levels",
        type=int,
        nargs="+",
        metavar="PERCENT",
        help="the contamination levels",
    )
    add_option("--trees", type=int, help="the number of trees")
    add_option("--seed", type=int, help="the seed of all random draws")

    add_option = add_job("one-class-sensitivity", sensitivity.run)
    add_option(
        "--levels",
        type=int,
        nargs="+",
        metavar="PERCENT",
        help="the contamination levels",
    )
    add_option(
        "--trees",
        type=int,
        nargs="+",
        help="the numbers of trees, the baseline's first",
    )
    add_option("--seeds", type=int, nargs="+", help="the seeds, the baseline's first")

    add_job("rank-features", selection.rank_features)
    add_job("sweep-baseline", selection.sweep_baseline)
    add_job("compare-models", selection.compare_models)
    add_job("tune", selection.tune)

    add_option = add_job("retrain-and-predict", prediction.retrain_and_predict)
    add_option("--model", choices=MODELS, help="the model to fit")
    add_job("predict", prediction.predict)
    add_job("explain", prediction.explain)
    add_job("rescore", rescoring.run)
    add_job("ledger-to-submission", submission.run)

    add_option = add_job("walk-forward", backtest.walk_forward)
    add_option(
        "--cutoff-dates",
        type=int,
        nargs="+",
        metavar="DAY",
        help="the days of the snapshots",
    )
    add_option("--horizon-days", type=int, help="how far ahead reports are predicted")

    add_job("read-files", loading.read_files)
    add_job("append-files", loading.append_files)
    add_job("refresh-directional", profiles.refresh_directional)
    add_job("refresh-pooled", profiles.refresh_pooled)

    add_option = add_job("backfill-snapshots", profiles.backfill_snapshots)
    add_option(
        "--cutoff-dates",
        type=int,
        nargs="+",
        metavar="DAY",
        help="the snapshots to (re)write",
    )

    add_option = add_job("watch", watching.watch)
    add_option(
        "--table",
        choices=watching.MONITORS,
        required=True,
        help="the table to keep current",
    )
    add_option(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch per e.g. '5 minutes'",
    )
    add_option(
        "--keep-versions",
        type=int,
        metavar="N",
        help="remove this run's superseded files",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and print its report as JSON."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("mulescope").setLevel(logging.INFO)
    job, spark = options.pop("job"), get_job_session()
    try:
        with temporary_scratch(spark):
            report = job(spark, **options).report
    except FileNotFoundError as error:
        raise SystemExit(f"not found: {error}") from error
    except NotEnoughData as error:
        raise SystemExit(f"not enough data: {error}") from error
    print(json.dumps(report, indent=2))
