"""Command-line interface: ``python -m txrisk <job> --<location> ...``.

Each job's options are generated from its function signature, and its help text from the function's docstring.
"""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from txrisk.plans.batch_scoring import backfill_scores, score_batch, score_csv_batch
from txrisk.plans.feature_selection import screen_variables, select_informative_features
from txrisk.plans.maintenance import (
    export_history,
    refresh_customers,
    revise_bin_rules,
    upsert_history,
)
from txrisk.plans.model_training import TrainedModel, train_forest, train_logistic
from txrisk.plans.outcome_model import split_by_customer, train_outcome_model
from txrisk.plans.prepared_features import prepare_features
from txrisk.plans.profile_report import publish_profile
from txrisk.plans.scorecard_upkeep import (
    backtest_scorecard,
    check_calibration,
    fit_bins,
    refit_scorecard,
)
from txrisk.plans.train_and_score import train_and_score, train_scorecard
from txrisk.plans.training_set import build_holdout_training_set, build_training_set
from txrisk.plans.uploads import ingest_uploads, score_uploads, score_uploads_with_refit
from txrisk.session import build_session
from txrisk.streaming.feed_monitors import track_bins, track_customers, track_days
from txrisk.streaming.history_upsert import track_history
from txrisk.streaming.runner import Pace
from txrisk.streaming.upload_scoring import score_arriving_uploads

JOBS = (
    publish_profile,
    prepare_features,
    build_training_set,
    build_holdout_training_set,
    select_informative_features,
    screen_variables,
    split_by_customer,
    train_logistic,
    train_forest,
    train_scorecard,
    train_outcome_model,
    train_and_score,
    fit_bins,
    refit_scorecard,
    backtest_scorecard,
    check_calibration,
    score_batch,
    score_csv_batch,
    backfill_scores,
    ingest_uploads,
    score_uploads,
    score_uploads_with_refit,
    export_history,
    upsert_history,
    refresh_customers,
    revise_bin_rules,
    score_arriving_uploads,
    track_customers,
    track_days,
    track_bins,
    track_history,
)

# argparse settings by parameter type. Parameters of other types are not exposed and keep their defaults.
_OPTIONS = {
    str: {"type": str},
    str | None: {"type": str},
    int: {"type": int},
    Sequence[str]: {"nargs": "+", "metavar": "COLUMN"},
    Pace: {
        "type": Pace,
        "metavar": "INTERVAL",
        "help": "keep running, with a batch every '1 minute', say",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="txrisk", description="Credit-risk jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"),
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for name, param in inspect.signature(job).parameters.items():
            if param.annotation in _OPTIONS:
                required = param.default is param.empty
                subparser.add_argument(
                    f"--{name.replace('_', '-')}",
                    required=required,
                    **_OPTIONS[param.annotation],
                )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, reusing the active SparkSession if there is one. Print the model path if the job saves a model."""
    options = vars(build_parser().parse_args(argv))
    job = options.pop("job")
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if isinstance(result, TrainedModel):
        print(result.path)
    elif isinstance(result, str):
        print(result)
