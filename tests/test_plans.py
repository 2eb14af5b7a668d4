"""Tests for the shared query plan helpers and the physical plans of the three shopper queries."""

import random
import re
import statistics
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from shelfwise.columns import DESCRIPTION, EAN, LIST_PRICE
from shelfwise.plans import ranking, reporting, scratch
from shelfwise.plans.components import connected_components
from shelfwise.plans.literals import literal_table
from shelfwise.plans.medians import price_summaries
from shelfwise.plans.partitions import default_partition_count, spread
from shelfwise.queries import comparison, searching
from tests.support.plain_tables import find_connected_components, group_by_key
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import to_decimal


@pytest.fixture
def plan_of(capsys):
    """Return a function that captures a DataFrame's physical plan as printed by ``explain``."""

    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    "query", [comparison.compare_basket, comparison.chain_basket_coverage]
)
def test_basket_filter_is_pushed_down_and_only_aggregates_are_shuffled(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    pushed_filters = " ".join(re.findall("PushedFilters: .*", plan))
    assert (
        f"In({EAN}" in pushed_filters and f"GreaterThan({LIST_PRICE}" in pushed_filters
    )
    assert DESCRIPTION not in plan
    assert "BroadcastHashJoin" in plan and not re.search(
        "SortMergeJoin|Python|InArrow", plan
    )


def test_search_prunes_columns_and_uses_top_n(spark, sample_dir, plan_of):
    plan = plan_of(searching.search_products(spark, sample_dir))
    assert f"ReadSchema: struct<{EAN}:string,{DESCRIPTION}:string>" in plan
    assert "TakeOrderedAndProject" in plan and not re.search(
        "RLIKE|Python|InArrow", plan
    )


def test_product_lookup_does_not_stage_data(spark, sample_dir, monkeypatch):
    monkeypatch.delattr(scratch, "new_folder")
    assert comparison.product_detail(spark, sample_dir).count() > 0


@pytest.mark.parametrize(
    ("value", "join"),
    [
        ("'short'", "BroadcastHashJoin"),
        ("repeat('x', 2000)", "SortMergeJoin"),
        ("array(struct(array(repeat('x', 2000), NULL)), NULL)", "SortMergeJoin"),
    ],
)
def test_lookup_is_broadcast_only_if_small_in_memory(
    spark, settings, plan_of, value, join
):
    staged_lookup = scratch.stage(
        spark.range(1000).selectExpr("id", f"{value} AS value")
    )
    assert staged_lookup.folder.size() < 200_000
    with settings({"spark.shelfwise.maxBroadcastBytes": "1m"}):
        assert join in plan_of(spark.range(10**9).join(staged_lookup.for_join(), "id"))


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_staged_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_table = scratch.stage(spark.range(3), total=F.sum("id"))
    with scratch.scratch_scope(spark):
        scoped_path = Path(scratch.stage(spark.range(1)).folder.path)
        assert scoped_path.is_dir() and scoped_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not scoped_path.exists()
    assert (outer_table.n_rows, outer_table.figures, outer_table.rows.count()) == (
        3,
        {"total": 3},
        3,
    )


def test_repartitioned_rows_are_not_coalesced(spark):
    repartitioned_df = spread(spark.range(1000).selectExpr("id % 500 AS n").distinct())
    assert repartitioned_df.select(
        F.spark_partition_id()
    ).distinct().count() == default_partition_count(spark)


@pytest.mark.parametrize(
    ("keys", "max_group_rows"),
    [([], 50), (["key"], 50), (["key"], 399), (["key"], 400)],
)
def test_row_numbers_are_correct_for_any_group_size(
    spark, settings, keys, max_group_rows
):
    rng = random.Random(7)
    rows = [
        (rng.choice("aaaaabbbcde"), rng.choice([None, *range(20)]), number)
        for number in range(400)
    ]
    sorted_rows = sorted(rows, key=lambda row: (row[1] is None, row[1] or 0, row[2]))
    groups = group_by_key((row[0] if keys else None, row) for row in sorted_rows)
    expected = [
        (*row, row_number)
        for group in groups.values()
        for row_number, row in enumerate(group, 1)
    ]

    overrides = {
        "spark.shelfwise.maxGroupRows": max_group_rows,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(overrides):
        df = literal_table(spark, rows, "key string, value int, number int")
        assert_same_rows(ranking.numbered(df, keys, ["value", "number"]), expected)


def test_medians_are_exact_for_dense_and_sparse_buckets(spark):
    rng = random.Random(8)
    samplers = [
        lambda: 100 + rng.randrange(3000) / 10_000,
        lambda: 10 ** rng.randrange(-3, 13),
        lambda: 5,
    ]
    groups = {
        size: [to_decimal(round(rng.choice(samplers)(), 4)) for _ in range(size)]
        for size in range(1, 60)
    }
    rows = [(size, price) for size, prices in groups.items() for price in prices]
    summaries_df = price_summaries(
        literal_table(spark, rows, "size int, price decimal(18,4)"), ["size"], "price"
    )
    aggregations = [len, min, max, sum, statistics.median_low]
    expected = [
        (size, *[aggregate(prices) for aggregate in aggregations])
        for size, prices in groups.items()
    ]
    assert sorted(collect_rows(summaries_df)) == expected


def test_connected_components_with_hub_and_random_edges(spark):
    rng = random.Random(9)
    edges = [(0, node) for node in range(1, 100)] + [
        tuple(rng.sample(range(90, 500), 2)) for _ in range(200)
    ]
    labels = collect_rows(
        connected_components(
            literal_table(spark, edges + edges + [(600, 600)], "a int, b int")
        )
    )
    components = {
        frozenset(nodes)
        for nodes in group_by_key((label, node) for node, label in labels).values()
    }
    assert components == set(map(frozenset, find_connected_components(edges).values()))


def test_report_exceeding_log_limit_is_written_to_parquet_in_full(spark, caplog):
    reporting.report_findings("Odd row", spark.range(reporting.MAX_LOGGED_ROWS + 50))
    assert len(caplog.messages) == reporting.MAX_LOGGED_ROWS + 1
    assert (
        spark.read.parquet(caplog.messages[-1].split()[-1]).count()
        == reporting.MAX_LOGGED_ROWS + 50
    )
