"""Tests for publishing tables: versioning, partitioning, compaction and clustering for lookups."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.columns import EAN
from shelfwise.queries import defaults, loading
from shelfwise.sources.warehouse import Warehouse
from tests.support.results import assert_same_rows, count_stored_rows, collect_rows

# Disable AQE coalescing so a small table keeps multiple partitions, as a large one would.
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_range_df(spark, start, end):
    return spark.range(start, end).selectExpr("id", "int(id % 3) AS part")


def test_tables_become_visible_atomically_on_publish(spark, output):
    draft = Warehouse(spark, output).draft()
    draft.replace("a", spark.range(1))
    draft.replace("b", spark.range(2))
    with pytest.raises(LookupError, match="No table a"):
        Warehouse(spark, output).current().read("a")

    draft.publish(day="monday")
    current = Warehouse(spark, output).current()
    assert (current.read("a").count(), current.read("b").count(), current.notes) == (
        1,
        2,
        {"day": "monday"},
    )


def test_replace_does_not_affect_existing_readers(spark, output):
    warehouse = Warehouse(spark, output)
    original_df = warehouse.replace("a", spark.range(5))
    assert warehouse.replace("a", original_df.filter("id < 2")).count() == 2
    assert original_df.count() == 5


def test_second_concurrent_writer_fails_to_publish(spark, output):
    first_draft = Warehouse(spark, output).draft()
    second_draft = Warehouse(spark, output).draft()
    first_draft.publish(writer="first")
    with pytest.raises(FileExistsError):
        second_draft.publish(writer="second")
    assert Warehouse(spark, output).current().notes == {"writer": "first"}


def test_rejects_reserved_partition_column_name(spark):
    with pytest.raises(ValueError, match="called load"):
        Warehouse(spark).replace("a", spark.range(1).toDF("Load"))


def test_resolves_latest_of_many_versions(spark, output):
    warehouse = Warehouse(spark, output)
    assert [warehouse.draft().publish().number for _ in range(20)] == list(range(1, 21))


def test_merge_rewrites_only_affected_partitions(spark):
    def sum_by_partition(df):
        return df.groupBy("part").agg(F.sum("id").alias("id"))

    draft = Warehouse(spark).draft()
    draft.merge("sums", make_range_df(spark, 0, 6), "part", sum_by_partition)
    unaffected_partitions = draft.tables["sums"].without([1])
    assert draft.merge(
        "sums", make_range_df(spark, 10, 11), "part", sum_by_partition
    ) == [1]
    assert draft.tables["sums"].without([1]) == unaffected_partitions
    assert dict(collect_rows(draft.read("sums"))) == {0: 3, 1: 15, 2: 7}


def test_small_upserts_are_compacted_without_rewriting_base_data(spark):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("part").alias("part"))

    draft = Warehouse(spark).draft()
    draft.accumulate("sums", make_range_df(spark, 0, 50_000), sum_by_id)
    (base_folder,) = draft.tables["sums"].folders
    for _ in range(10):
        draft.accumulate("sums", make_range_df(spark, 1, 3), sum_by_id)
    assert (
        draft.tables["sums"].folders[0] == base_folder
        and len(draft.tables["sums"].folders) <= 4
    )
    assert count_stored_rows(draft.warehouse, "sums") <= 50_000 + 30
    assert dict(collect_rows(sum_by_id(draft.read("sums")).filter("id < 5"))) == {
        0: 0,
        1: 11,
        2: 22,
        3: 0,
        4: 1,
    }


@pytest.mark.parametrize(("partition_by", "n_folders"), [("part", 3), (None, 1)])
def test_compaction_preserves_rows_and_supersedes_small_folders(
    spark, output, partition_by, n_folders
):
    warehouse = Warehouse(spark, output)
    draft = warehouse.draft()
    draft.append("a", make_range_df(spark, 0, 3), partition_by)
    draft.append("a", make_range_df(spark, 3, 4), partition_by)
    draft.publish(batch_id=7)
    assert warehouse.superseded_folders() == []

    compacted = warehouse.compact("a")
    assert_same_rows(compacted.read("a"), [(0, 0), (1, 1), (2, 2), (3, 0)])
    assert len(compacted.tables["a"].folders) == n_folders and compacted.notes == {
        "batch_id": 7
    }
    assert [Path(folder).is_dir() for folder in warehouse.superseded_folders()] == [
        True,
        True,
    ]


def test_clustering_lets_ean_lookup_skip_most_rows(spark, settings, sample_dir, output):
    with settings(NO_COALESCE_SETTINGS):
        loading.clustered_price_write(spark, sample_dir, output)
    footers = [pq.read_metadata(path) for path in Path(output).rglob("*.parquet")]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    row_group_stats = [
        (row_group.column(0).statistics, row_group.num_rows) for row_group in row_groups
    ]
    rows_to_scan = sum(
        n_rows
        for ean_stats, n_rows in row_group_stats
        if ean_stats.min <= defaults.DEFAULT_EAN <= ean_stats.max
    )
    assert 0 < rows_to_scan < 0.3 * sum(n_rows for _, n_rows in row_group_stats)


def test_clustered_write_splits_hot_key_across_files(spark, settings):
    skewed_df = spark.range(0, 24_000, 1, 12).selectExpr(
        f"if(id % 2 = 0, 'hot', string(id)) AS {EAN}"
    )
    with settings(NO_COALESCE_SETTINGS):
        stored_df = Warehouse(spark).replace("precios", skewed_df, cluster_by=EAN)
    rows_per_file_df = (
        stored_df.select(F.input_file_name().alias("file")).groupBy("file").count()
    )
    assert max(row["count"] for row in rows_per_file_df.collect()) <= 24_000 / 5
