"""Command-line interface for corpus jobs. See ``python -m shelfwise.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfwise.jobs import Job, parse_parameters, get_job_summary
from shelfwise.llm import queries
from shelfwise.session import build_session


def discover_corpus_jobs() -> dict[str, Job]:
    """Return the functions in ``queries`` that require only ``spark`` and ``data_dir``, keyed by name."""

    def get_required_params(function: Job) -> list[str]:
        return [
            name
            for name, param in inspect.signature(function).parameters.items()
            if param.default is param.empty
        ]

    functions = inspect.getmembers(queries, inspect.isfunction)
    return {
        name: function
        for name, function in functions
        if get_required_params(function) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and save its result."""
    jobs = discover_corpus_jobs()
    parser = argparse.ArgumentParser(
        prog="shelfwise.llm",
        description="Run a corpus job over a folder of tables.",
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}\n      {get_job_summary(job)}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("tables", help="folder with the input tables")
    parser.add_argument("result", help="new folder for the result, as Parquet")
    parser.add_argument("parameters", nargs="*", metavar="name=value")
    args = parser.parse_args(argv)

    job = jobs[args.job]
    spark = SparkSession.getActiveSession() or build_session()
    job(spark, args.tables, **parse_parameters(job, args.parameters)).write.parquet(
        args.result
    )


if __name__ == "__main__":
    main()
