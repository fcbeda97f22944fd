"""Run a job from the command line: ``python -m gangway JOB INPUT [options]``."""

import argparse
import ast
import inspect
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from gangway.jobs import JOBS
from gangway.sources.outputs import overwrite_table

Jobs = Mapping[str, Callable[..., DataFrame]]


def parse_arguments(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS
) -> argparse.Namespace:
    """Parse CLI arguments, with one subcommand per job and one option per keyword parameter."""
    parser = argparse.ArgumentParser(
        prog="gangway", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job)
        _, source, *options = inspect.signature(job).parameters.values()
        subparser.add_argument(
            "source", metavar=source.name.upper(), help="where the input lies"
        )
        subparser.add_argument(
            "--output", help="store the result as the table in this folder"
        )
        for option in options:
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                type=_get_option_parser(option),
                default=option.default,
                help="default: %(default)s",
            )
    return parser.parse_args(argv)


def _get_option_parser(option: inspect.Parameter) -> Callable[[str], object]:
    """Return ``str`` for a string option, else a parser for numbers, booleans or numeric tuples."""

    def literal(text: str) -> object:
        try:
            return ast.literal_eval(
                f"({text},)" if isinstance(option.default, tuple) else text
            )
        except SyntaxError as error:
            raise ValueError(text) from error

    return str if option.annotation == str | None else literal


def run(
    spark: SparkSession,
    job: Callable,
    source: str,
    output: str | None,
    **options: object,
) -> None:
    """Run a job, write its result to ``output`` if given, and show the first rows."""
    result_df = job(spark, source, **options)
    (overwrite_table(result_df, output) if output else result_df).show(30, truncate=40)


def main(jobs: Jobs = JOBS) -> None:
    args = parse_arguments(jobs=jobs)
    builder = SparkSession.builder.appName(f"gangway {args.job.__name__}")
    with builder.config("spark.ui.enabled", "false").getOrCreate() as spark:
        run(spark, **vars(args))


if __name__ == "__main__":
    main()
