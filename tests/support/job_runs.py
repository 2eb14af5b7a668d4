"""Run jobs concurrently to speed up tests, since jobs on small tables spend most of their time waiting for Spark."""

from collections.abc import Iterable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from shelfwise.jobs import discover_jobs
from shelfwise.plans.scratch import stage


class JobRuns:
    """Job results for one input folder, keyed by job name. A job's exception is raised when its result is accessed."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder
        self._runs: dict[str, Future] = {}

    def including(self, names: Iterable[str]) -> "JobRuns":
        """Run the named jobs, skipping any that have already run."""
        jobs = discover_jobs()
        with ThreadPoolExecutor(5) as pool:
            for name in sorted(set(names) - self._runs.keys()):
                self._runs[name] = pool.submit(
                    lambda job: stage(job(self._spark, self._folder)).rows, jobs[name]
                )
        return self

    def __getitem__(self, name: str) -> DataFrame:
        return self._runs[name].result()
