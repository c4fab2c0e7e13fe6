"""CLI that exposes each job in ``vitalmatch.plans`` as a subcommand, with its parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from vitalmatch.plans import (
    audits,
    cleaning,
    data_quality,
    incremental,
    linkage,
    mortality,
    pairs,
    streams,
    training,
)
from vitalmatch.session import build_session
from vitalmatch.sources.readers import Sources

_JOB_MODULES = (
    linkage,
    cleaning,
    pairs,
    training,
    incremental,
    streams,
    data_quality,
    audits,
    mortality,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the runnable jobs, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def _sources(text: str) -> Sources:
    """Parse a directory path or a comma-separated list of ``table=path`` entries."""
    entries = [entry.partition("=") for entry in text.split(",")]
    if all(table.isidentifier() and path for table, _, path in entries):
        return {table: path for table, _, path in entries}
    return text


# Converters by type annotation. Parameters of other types, such as callbacks, get no CLI option.
_ARGUMENT_CONVERTERS = {
    int: int,
    int | None: int,
    str: str,
    str | None: str,
    Sequence[str]: lambda text: text.split(","),
    Sources: _sources,
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "vitalmatch", description="Link patients to death records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in get_jobs().items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        subparser.set_defaults(job=job)
        for parameter in inspect.signature(job).parameters.values():
            if parameter.annotation in _ARGUMENT_CONVERTERS:
                is_required = parameter.default is parameter.empty
                subparser.add_argument(
                    f"--{parameter.name.replace('_', '-')}",
                    type=_ARGUMENT_CONVERTERS[parameter.annotation],
                    required=is_required,
                    default=parameter.default,
                    help=(
                        "default %(default)s"
                        if parameter.default and not is_required
                        else None
                    ),
                )
        subparser.add_argument(
            "--output", help="write the result as Parquet to this new folder"
        )
        subparser.add_argument(
            "--show", type=int, metavar="N", help="print N rows of the result"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job. Results contain PII, so rows are printed only on request."""
    options = vars(_build_parser().parse_args(argv))
    job, output_path, show_limit = (
        options.pop(name) for name in ("job", "output", "show")
    )
    spark = build_session()
    result = job(spark, **options)
    if output_path:
        result.write.parquet(output_path)
        result = spark.read.parquet(output_path)
    if show_limit:
        result.show(show_limit, truncate=False)
    print(f"{job.__name__}: {result.count()} rows")
