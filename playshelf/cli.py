"""Command-line interface: ``playshelf JOB DATA_DIR [--store-dir DIR] [job options]``."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from playshelf.jobs import JOBS
from playshelf.session import build_session

# Option parsers by parameter type annotation. DataFrames are passed as Parquet paths,
# and unlisted types are parsed as JSON.
_OPTIONAL_DATAFRAME = DataFrame | None
_PARSERS = {str: str, int: int, float: float, int | None: int, _OPTIONAL_DATAFRAME: str}


def _get_job_options(job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    ]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="playshelf", description="Run one job.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder with the input tables")
        subparser.add_argument(
            "--store-dir",
            help="folder for the tables that jobs write; default: a trial run",
        )
        subparser.add_argument(
            "--result",
            help="new folder to write the result to as Parquet; default: show it",
        )
        for option in _get_job_options(job):
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_PARSERS.get(option.annotation, json.loads),
                default=option.default,
                required=option.default is option.empty,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("playshelf").setLevel(logging.INFO)
    spark, job = build_session(), JOBS[args.job]
    kwargs = {}
    for option in _get_job_options(job):
        value = getattr(args, option.name)
        kwargs[option.name] = (
            spark.read.parquet(value)
            if value and option.annotation == _OPTIONAL_DATAFRAME
            else value
        )

    result_df = job(spark, args.data_dir, args.store_dir, **kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show(truncate=60)
