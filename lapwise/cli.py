"""Run any job from the command line."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import datetime

from lapwise.jobs import JOBS
from lapwise.plans import (
    corrections,
    dashboard,
    datasets,
    exports,
    layout,
    profile,
    scoring,
    seasons,
)
from lapwise.plans.models import Cohort
from lapwise.session import build_session
from lapwise.sources.warehouse import DATASETS


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _cohort(text: str) -> Cohort:
    return Cohort(*text.split(","))


# Additional jobs that read from a directory other than the input table directory.
_FOLDER_JOBS = (
    exports.clean_folder,
    dashboard.published_profiles,
    dashboard.published_races,
    dashboard.published_laps,
    dashboard.compare_athletes,
    seasons.deliver_seasons,
    seasons.replace_seasons,
    seasons.undo_last_delivery,
    seasons.changed_season_laps,
    corrections.apply_corrections,
    corrections.corrected_profiles,
    corrections.changed_figures,
    corrections.reconcile_ledger,
    layout.add_to_buckets,
    layout.expired_folders,
    profile.profile_table,
    scoring.save_place_forests,
    scoring.score_ingested_races,
)
COMMANDS = JOBS | {job.__name__: job for job in _FOLDER_JOBS}

# The argparse definition of each supported job parameter.
_ARGUMENTS = {
    "folder": {"help": "the folder to read"},
    "path": {"help": "the file or folder of the table"},
    "data_dir": {"help": "the folder of the input tables"},
    "--out-dir": {
        "required": True,
        "help": "the folder of the tables that the job keeps",
    },
    "--name": {"help": "only this athlete, written as in the results"},
    "--names": {
        "nargs": "+",
        "required": True,
        "metavar": "NAME",
        "help": "the athletes to compare",
    },
    "--dataset": {"choices": (*DATASETS, datasets.BY_SEASON)},
    "--event": {"help": "the event's standard title"},
    "--start-pos": {"type": int, "help": "the start lane"},
    "--position-change": {"type": int, "help": "positions gained in one lap"},
    "--cohort": {
        "type": _cohort,
        "metavar": "SEASON,EVENT,GENDER",
        "help": "the races to learn from",
    },
    "--since": {
        "type": datetime.fromisoformat,
        "required": True,
        "help": "when the new rows begin",
    },
    "--delivery": {
        "required": True,
        "help": "a name for these rows; a known name is not applied again",
    },
    "--buckets": {
        "type": int,
        "help": "how many buckets, and so tasks, the tables are cut into",
    },
    "--file-format": {
        "choices": ("parquet", "csv"),
        "help": "if the file names don't tell",
    },
    "--tables": {
        "nargs": "+",
        "metavar": "TABLE",
        "help": "the tables of the folder to profile",
    },
    "--max-distance": {
        "type": int,
        "help": "the most edits between a text and its suggestion",
    },
    "--files-per-batch": {"type": int, "help": "how many new files make one batch"},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lapwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in COMMANDS.items():
        description = inspect.getdoc(job)
        parameters = inspect.signature(job).parameters
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for argument, options in _ARGUMENTS.items():
            if argument.lstrip("-").replace("-", "_") in parameters:
                subparser.add_argument(argument, default=argparse.SUPPRESS, **options)
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to this new folder as Parquet",
        )
        subparser.add_argument(
            "--rows",
            type=int,
            default=20,
            help="how many rows to print if it isn't saved",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if not run with spark-submit"
        )
        subparser.add_argument(
            "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and print or save its result."""
    args = _build_parser().parse_args(argv)
    job = COMMANDS[args.job]
    job_kwargs = {
        name: value
        for name, value in vars(args).items()
        if name in inspect.signature(job).parameters
    }
    result_df = job(build_session(args.master, dict(args.conf)), **job_kwargs)
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(args.rows, truncate=40)
