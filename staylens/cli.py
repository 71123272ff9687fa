"""Command-line job runner. Options and help text come from each job's signature and docstring."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from staylens.plans import (
    cleaning,
    clients,
    clusters,
    comments,
    dashboard,
    evaluation,
    features,
    importing,
    imputation,
    loading,
    profiling,
    requests,
    service,
    training,
    vectors,
)
from staylens.session import build_session
from staylens.streaming import jobs as streams

JOB_MODULES = (
    importing,
    loading,
    cleaning,
    profiling,
    imputation,
    features,
    clients,
    comments,
    vectors,
    clusters,
    training,
    evaluation,
    service,
    requests,
    dashboard,
    streams,
)


def jobs(
    modules: Sequence[ModuleType] = JOB_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    """Map names to functions in ``modules`` whose first parameters are ``spark, data_dir``."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and list(inspect.signature(job).parameters)[:2] == ["spark", "data_dir"]
    }


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the selected job, then show its first rows or write the result as Parquet."""
    options = vars(_build_parser(modules).parse_args(argv))
    job = options.pop("job")
    output = options.pop("output")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("staylens").setLevel(logging.INFO)
    result = job(SparkSession.getActiveSession() or build_session(), **options)
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="staylens", description="Run a job on Spark")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in jobs(modules).items():
        doc = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            option = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                option,
                required=parameter.default is parameter.empty,
                default=parameter.default,
                nargs="+" if isinstance(parameter.default, tuple) else None,
            )
        subparser.add_argument(
            "--output", help="a new folder to write the result to, as Parquet"
        )
        subparser.set_defaults(job=job)
    return parser
