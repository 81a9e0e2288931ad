"""Command-line interface: ``python -m tillmark <job> <input> [options]``.

Each job is a subcommand whose arguments are derived from the job's function signature.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillmark.jobs import (
    audits,
    deliveries,
    demand,
    ingest,
    inventory,
    loyalty,
    recommendations,
    reports,
    sales,
    updates,
)
from tillmark.operators.calendars import Holdout
from tillmark.session import build_session
from tillmark.streaming import jobs as streams

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    ingest,
    deliveries,
    audits,
    loyalty,
    sales,
    demand,
    inventory,
    recommendations,
    reports,
    updates,
    streams,
)


def discover_jobs() -> dict[str, Job]:
    """Return the job modules' public functions that take a ``spark`` parameter, keyed by name."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(member).parameters
    }


def setting(text: str) -> tuple[str, str]:
    """Parse a Spark config entry in ``key=value`` format."""
    key, value = text.split("=", 1)
    return key, value


# Maps the type of an option's default value to its (parser, metavar).
_OPTION_PARSERS = {
    int: (int, "N"),
    float: (float, "X"),
    date: (date.fromisoformat, "YYYY-MM-DD"),
    Holdout: (Holdout.parse, "YYYY-MM[:MONTHS]"),
}


def _add_arguments(subparser: argparse.ArgumentParser, job: Job) -> None:
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        if parameter.default is parameter.empty:
            subparser.add_argument(parameter.name)
            continue
        parse_value, metavar = _OPTION_PARSERS.get(type(parameter.default), (str, None))
        subparser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            type=parse_value,
            metavar=metavar,
            default=parameter.default,
            help=None if parameter.default is None else "default: %(default)s",
        )
    run_group = subparser.add_argument_group("running")
    run_group.add_argument(
        "--master", help="default: that of spark-submit, else this machine"
    )
    run_group.add_argument(
        "--conf", type=setting, action="append", default=[], metavar="KEY=VALUE"
    )
    run_group.add_argument(
        "--save", metavar="NEW_DIR", help="write the whole result there"
    )
    run_group.add_argument(
        "--format", choices=["parquet", "json", "csv"], default="parquet"
    )
    run_group.add_argument(
        "--show", type=int, default=20, metavar="N", help="else print N rows"
    )


def parse_arguments(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tillmark", description="Run a job on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in (jobs or discover_jobs()).items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and save or print its result."""
    _, *param_names = inspect.signature(args.job).parameters
    result_df = args.job(spark, **{name: getattr(args, name) for name in param_names})
    if args.save:
        result_df.write.save(
            args.save, args.format, header=True, ignoreNullFields=False
        )
    else:
        result_df.show(args.show, truncate=False)


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    args = parse_arguments(argv, jobs)
    logging.basicConfig(format="%(levelname)s %(message)s")
    with build_session(args.master, dict(args.conf)) as spark:
        run(spark, args)
