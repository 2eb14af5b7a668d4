"""Partition sizing and repartitioning helpers."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_TASK_ROWS = 500_000


def default_partition_count(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and ``spark.sql.shuffle.partitions``, if set."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", "1")),
    )


def rows_per_task(spark: SparkSession) -> int:
    """How many rows a task should sort or group at a time: ``spark.shelfwise.taskRows``."""
    return int(spark.conf.get("spark.shelfwise.taskRows", str(_TASK_ROWS)))


def spread(df: DataFrame, *keys: str, n_rows: int = 0) -> DataFrame:
    """Repartition distinct rows, by ``keys`` if given, before a step that is expensive for its input size.

    The explicit partition count stops AQE from coalescing the small partitions into one. Spark
    ignores it if the input was just grouped by the same keys, so omit the keys in that case.
    Pass the step's total row count as ``n_rows`` so that larger inputs get more tasks, not larger ones.
    """
    n_partitions = max(
        default_partition_count(df.sparkSession),
        math.ceil(n_rows / rows_per_task(df.sparkSession)),
    )
    return df.repartition(n_partitions, *(keys or [F.xxhash64(*df.columns)]))


def cluster_by_range(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition and sort by ``keys``, so that lookups can skip data using Parquet statistics.

    The source partition ID breaks ties, which spreads a hot key across adjacent files. Rows are
    counted first because AQE relies on compressed sizes and never adds partitions to a sort.
    """
    spark = df.sparkSession
    n_tasks = math.ceil(df.count() / rows_per_task(spark))
    partition_args = (
        [max(n_tasks, spark.sparkContext.defaultParallelism)] if n_tasks > 1 else []
    )
    tagged = df.withColumn("_origin", F.spark_partition_id())
    return (
        tagged.repartitionByRange(*partition_args, *keys, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*keys)
    )
