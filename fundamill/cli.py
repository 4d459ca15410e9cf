"""Command-line interface for running jobs. Options are derived from each job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from fundamill.catalog import jobs
from fundamill.errors import UsageError
from fundamill.session import build_session
from fundamill.sources.folders import write_folder

# Job parameters exposed as CLI options.
_OPTIONS = {
    "data_dir": {"help": "folder of the input tables"},
    "output_dir": {
        "help": "folder of the written tables; name it again to carry on from them"
    },
    "as_of": {
        "help": "the job's clock as ISO text; default now",
        "type": datetime.fromisoformat,
    },
    "first_day": {
        "help": "day of the first run, as ISO text",
        "type": date.fromisoformat,
    },
    "last_day": {
        "help": "day of the last run, as ISO text",
        "type": date.fromisoformat,
    },
    "without_ttm": {
        "help": "leave out trailing-twelve-months rows",
        "action": "store_true",
    },
    "source": {"help": "name of the listing source to work on"},
    "protocol": {"help": "protocol of the endpoints to work on"},
    "files": {"help": "file, folder or pattern of the downloaded files"},
    "table": {"help": "name of an input table"},
    "origin": {"help": "name of the table or view in the database"},
}


def _add_job_subcommand(subparsers, name: str, job: Callable) -> None:
    description = inspect.getdoc(job)
    subparser = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    subparser.set_defaults(job=job)
    for parameter in inspect.signature(job).parameters.values():
        if parameter.name in _OPTIONS:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                required=parameter.default is parameter.empty,
                default=(
                    datetime.now() if parameter.name == "as_of" else parameter.default
                ),
                **_OPTIONS[parameter.name],
            )
    subparser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparser.add_argument(
        "--save", metavar="FOLDER", help="write the result to this new folder"
    )
    subparser.add_argument(
        "--show", type=int, default=20, metavar="N", help="result rows to print"
    )


def main(
    argv: Sequence[str] | None = None, offered: Mapping[str, Callable] | None = None
) -> None:
    """Run the job named in `argv` and print the first rows of its result.

    `offered` maps names to the available jobs and defaults to the job catalog.
    """
    parser = argparse.ArgumentParser(
        prog="fundamill", description="Company fundamentals on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((offered or jobs()).items()):
        _add_job_subcommand(subparsers, name, job)
    options = vars(parser.parse_args(argv))
    job, save_dir, show_rows = (options.pop(name) for name in ("job", "save", "show"))
    spark_conf = dict(setting.partition("=")[::2] for setting in options.pop("conf"))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("fundamill").setLevel(logging.INFO)
    try:
        result_df = job(build_session(settings=spark_conf), **options)
    except UsageError as exc:
        parser.error(str(exc))
    if save_dir:
        result_df = write_folder(result_df, save_dir)
    if show_rows:
        result_df.show(show_rows, truncate=40)
