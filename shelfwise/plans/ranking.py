"""Rank and select rows within groups. Strings sort by code point, with nulls last.

Choose a helper by group size: ``numbered_small`` when the size is bounded, for example by the number
of chains; ``top_n_per_group`` for the top rows of groups of any size; ``numbered`` for all rows of
groups of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.columns import POSITION
from shelfwise.plans.partitions import default_partition_count
from shelfwise.plans.scratch import stage_lookup_table, stage

Order = Sequence[str | Column]

_MAX_GROUP_ROWS = 100_000


def nulls_last_key(*columns: str) -> Column:
    """Build a struct sort key that orders by the given columns, with nulls last."""
    fields = [
        field
        for name in columns
        for field in (F.isnull(name).alias(f"_no_{name}"), name)
    ]
    return F.struct(*fields)


def first_by(*columns: str) -> Column:
    """Aggregate to a struct of ``columns`` from the group's first row when ordered by those columns."""
    return F.min(nulls_last_key(*columns))


def most_frequent(value: Column, frequency: Column) -> Column:
    """Aggregate pre-counted values to their mode, ignoring nulls and breaking ties by the smallest value."""
    return F.min(
        F.when(
            value.isNotNull(),
            F.struct((-frequency).alias("lack"), value.alias("value")),
        )
    )["value"]


def numbered_small(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add ``position``, the 1-based row number within each group. Every group must fit in one task."""
    return rows.withColumn(
        POSITION,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*_sort_keys(order))),
    )


def numbered(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Add ``position`` (bigint), the 1-based row number within groups of any size. Keys must not be null.

    Group sizes are computed first. Groups larger than ``spark.shelfwise.maxGroupRows`` are
    range-partitioned across tasks; the rest use a regular window function.
    """
    max_rows = int(
        rows.sparkSession.conf.get("spark.shelfwise.maxGroupRows", str(_MAX_GROUP_ROWS))
    )

    def number_by_window(df: DataFrame) -> DataFrame:
        return numbered_small(df, keys, order).withColumn(
            POSITION, F.col(POSITION).cast("bigint")
        )

    staged = stage(rows)
    if staged.n_rows <= max_rows:
        return number_by_window(staged.rows)
    if not keys:
        return _number_by_range_partition(staged.rows, keys, order)
    hot_keys = stage(
        staged.rows.groupBy(*keys).count().filter(F.col("count") > max_rows)
    )
    if not hot_keys.n_rows:
        return number_by_window(staged.rows)
    large_df, small_df = (
        staged.rows.join(hot_keys.for_join(), list(keys), how)
        for how in ("left_semi", "left_anti")
    )
    return (
        number_by_window(small_df)
        .unionByName(_number_by_range_partition(large_df, keys, order))
        .select(*rows.columns, POSITION)
    )


def with_global_position(rows: DataFrame, order: Order) -> DataFrame:
    """Add ``position`` (bigint), a 1-based global row number. Intended for large tables; scans the input twice."""
    return _number_by_range_partition(rows, [], order)


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order: Order, count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group of any size, with their ``position`` (int).

    Below the window group limit threshold, Spark applies the limit before the shuffle, so a skewed
    group never lands in a single task. Otherwise large groups are numbered across range partitions.
    """
    has_limit_pushdown = count < int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    ranked = (numbered_small if has_limit_pushdown else numbered)(rows, keys, order)
    return ranked.filter(F.col(POSITION) <= count).withColumn(
        POSITION, F.col(POSITION).cast("int")
    )


def filter_running_minima(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Keep rows that set a new running minimum of ``value_col`` in their group, and add ``previous_low``.

    A row that is not a new minimum in a subset of its group cannot be one in the whole group, so a
    salted first pass prunes most rows before the per-group pass. Nulls sort first here.
    """
    salt = F.pmod(
        F.xxhash64(value_col), F.lit(default_partition_count(rows.sparkSession))
    )
    for partition in ([*keys, salt], keys):
        window = (
            Window.partitionBy(*partition)
            .orderBy(*order, value_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        rows = rows.withColumn("previous_low", F.min(value_col).over(window))
        rows = rows.filter(
            F.isnull("previous_low") | (F.col(value_col) < F.col("previous_low"))
        )
    return rows


def _number_by_range_partition(
    rows: DataFrame, keys: Sequence[str], order: Order
) -> DataFrame:
    """Number rows within sorted range partitions, offset by the group's row count in preceding partitions."""
    sort_keys = _sort_keys([*keys, *order])
    sorted_df = rows.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    staged = stage(
        sorted_df.withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    offsets = (
        staged.rows.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_size"), F.max("_id").alias("_last_id"))
        .select(
            *keys,
            "_slice",
            (F.sum("_size").over(window) - F.col("_last_id")).alias("_shift"),
        )
    )
    joined = staged.rows.join(stage_lookup_table(offsets), [*keys, "_slice"])
    return joined.select(
        *rows.columns, (F.col("_id") + F.col("_shift")).alias(POSITION)
    )


def _sort_keys(order: Order) -> list[Column]:
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order]
