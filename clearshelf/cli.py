"""Run one job from the command line. Its options are the parameters of the job's function."""

import argparse
import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from inspect import getdoc, signature

from clearshelf.jobs import JOBS, Jobs
from clearshelf.session import build_session


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


# Option parsers by type annotation. Any other type is parsed as JSON.
_READERS = {
    str: str,
    str | None: str,
    int: int,
    int | None: int,
    float: float,
    datetime: _parse_timestamp,
}


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="clearshelf", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        subparser = subparsers.add_parser(
            name, help=getdoc(job).partition("\n")[0], description=getdoc(job)
        )
        subparser.add_argument(
            "data_dir",
            nargs="+",
            help="folders of input tables or of earlier output, in order",
        )
        subparser.add_argument(
            "--result",
            help="new folder for the whole result as Parquet, instead of a preview",
        )
        for parameter in list(signature(job).parameters.values())[2:]:
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_READERS.get(parameter.annotation, json.loads),
                default=parameter.default,
                help="default: %(default)s",
            )
    return parser


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run the requested job, then write or preview its result."""
    options = vars(build_parser(jobs).parse_args(argv))
    job = jobs[options.pop("job")]
    result_dir = options.pop("result")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("clearshelf").setLevel(logging.INFO)
    result_df = job(build_session(), **options)
    if result_dir:
        result_df.write.parquet(result_dir)
    else:
        result_df.show(truncate=60)
