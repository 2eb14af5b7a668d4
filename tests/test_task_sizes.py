"""Task counts scale with table size to keep tasks bounded, and exploded rows are not shuffled."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from shelfwise.columns import (
    BRAND,
    CHAIN_NAME,
    DESCRIPTION,
    EAN,
    LIST_PRICE,
    PROMO_1,
    PROMO_2,
)
from shelfwise.models.substitutes import propose_substitutes
from shelfwise.operators import baskets
from shelfwise.operators.offers import best_prices
from shelfwise.operators.quality import conflicting_prices
from shelfwise.operators.snapshots import replace_snapshot
from shelfwise.sources.warehouse import Warehouse
from tests.support.results import collect_rows

N_BASKETS = 40
SMALL_TASK_SETTINGS = {"spark.shelfwise.taskRows": 4}
CHAINS_ONLY_BROADCAST_SETTINGS = {
    "spark.shelfwise.maxBroadcastBytes": "1k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def retailers(spark):
    return spark.range(0, 4, 1, 1).selectExpr(
        "string(id) AS id_comercio", "'1' AS id_bandera", f"'c' || id AS {CHAIN_NAME}"
    )


@pytest.fixture(scope="module")
def prices(spark):
    """Fifty products with a list price of 10 + n at chain n and a promotional price of 5 at the last chain."""
    return spark.range(0, 200, 1, 1).selectExpr(
        "string(id % 4) AS id_comercio",
        "'1' AS id_bandera",
        "'1' AS id_sucursal",
        f"'p' || (id div 4) AS {EAN}",
        f"'leche 1 l' AS {DESCRIPTION}",
        f"cast(10 + id % 4 AS decimal(18, 4)) AS {LIST_PRICE}",
        f"cast(if(id % 4 = 3, 5, NULL) AS decimal(18, 4)) AS {PROMO_1}",
        f"cast(NULL AS decimal(18, 4)) AS {PROMO_2}",
    )


def make_basket_log(spark, *eans):
    return (
        spark.range(0, N_BASKETS, 1, 1)
        .toDF("basket_id")
        .withColumn("eans", F.lit(list(eans)))
    )


def repeat_for_each_basket(*rows):
    return [(basket_id, *row) for basket_id in range(N_BASKETS) for row in rows]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def max_shuffle_partitions(df):
    return max(
        map(
            int,
            re.findall(
                r"Exchange hashpartitioning\(.*, (\d+)\)", get_executed_plan(df)
            ),
        )
    )


def test_itemize_baskets_scales_partitions_with_log_size(
    spark, settings, prices, retailers
):
    with settings(SMALL_TASK_SETTINGS):
        result = baskets.itemize_baskets(
            make_basket_log(spark, "p1", "p2"), prices, retailers
        )
    assert max_shuffle_partitions(result) == 20
    assert sorted(collect_rows(result)) == repeat_for_each_basket(
        (1, "p1", "c0", 10, 10), (2, "p2", "c0", 10, 10)
    )


def test_basket_log_is_not_broadcast_when_catalogue_is_large(
    spark, settings, prices, retailers
):
    catalogue_df = prices.withColumn(
        EAN, F.explode(F.expr(f"transform(sequence(1, 100), n -> md5({EAN} || n))"))
    )
    with settings(
        {
            "spark.shelfwise.maxBroadcastBytes": "1k",
            "spark.sql.autoBroadcastJoinThreshold": "20k",
        }
    ):
        staged_baskets = baskets.stage_baskets(make_basket_log(spark, "p1", "p2"))
        offers = baskets.best_offers(catalogue_df, retailers)
        assert "Broadcast" not in get_executed_plan(
            baskets.with_offers(staged_baskets, offers)
        )


def test_compare_baskets_scales_partitions_with_log_size(
    spark, settings, prices, retailers
):
    with settings(SMALL_TASK_SETTINGS):
        result = baskets.compare_baskets(
            make_basket_log(spark, "p1", "p2"), prices, retailers
        )
    assert max_shuffle_partitions(result) == 20
    assert sorted(collect_rows(result)) == repeat_for_each_basket(
        *[(n + 1, f"c{n}", 20 + 2 * n, 2) for n in range(4)]
    )


def test_price_with_quantities_scales_partitions_with_item_count(
    spark, settings, prices, retailers
):
    with settings(SMALL_TASK_SETTINGS):
        result = baskets.price_with_quantities(
            make_basket_log(spark, "p1", None, "p1", "p2"), prices, retailers
        )
    assert max_shuffle_partitions(result) == 30
    assert sorted(collect_rows(result)) == repeat_for_each_basket((3, 4, "c0", 30))


def test_promotion_totals_are_not_shuffled_by_chain(spark, settings, prices, retailers):
    with settings(CHAINS_ONLY_BROADCAST_SETTINGS):
        result = baskets.price_with_promotions(
            make_basket_log(spark, "p1", "p2"), prices, retailers
        )
        assert not re.search(
            f"Exchange hashpartitioning.*({CHAIN_NAME}|chain_no)",
            get_executed_plan(result),
        )
        assert sorted(collect_rows(result)) == repeat_for_each_basket(
            ("c0", 20, "c3", 10)
        )


def test_propose_substitutes_computes_totals_without_window(spark, prices, retailers):
    stocked_df = prices.filter(f"{EAN} = 'p2' OR ({EAN} = 'p1' AND id_comercio != '3')")
    categories_df = prices.selectExpr(EAN, "'leche' AS category").distinct()
    result = propose_substitutes(
        make_basket_log(spark, "p1", "p2"),
        stocked_df,
        retailers,
        categories=categories_df,
    )
    assert "Window" not in get_executed_plan(result)
    assert sorted(collect_rows(result)) == repeat_for_each_basket(
        ("c3", "p1", "missing", None, "p2", 1, 13, 26)
    )


def test_propose_substitutes_evaluates_description_once_per_row(
    spark, prices, retailers
):
    udf_calls = spark.sparkContext.accumulator(0)

    @F.udf
    def get_description(ean):
        udf_calls.add(1)
        return "leche sol 1 l"

    stocked_df = prices.filter(f"{EAN} = 'p2' OR ({EAN} = 'p1' AND id_comercio != '3')")
    enriched_df = stocked_df.withColumns(
        {DESCRIPTION: get_description(EAN), BRAND: F.lit("Sol")}
    )
    result = propose_substitutes(
        make_basket_log(spark, "p1", "p2"), enriched_df, retailers
    )
    assert sorted(collect_rows(result)) == repeat_for_each_basket(
        ("c3", "p1", "missing", None, "p2", 1, 13, 26)
    )
    assert udf_calls.value == 7


def test_count_near_misses_scales_partitions_with_log_size(
    spark, settings, prices, retailers
):
    with settings(SMALL_TASK_SETTINGS):
        result = baskets.count_near_misses(
            make_basket_log(spark, "p1", "unknown"), prices, retailers
        )
    assert max_shuffle_partitions(result) == 20
    assert sorted(collect_rows(result)) == [
        (f"c{n}", "unknown", N_BASKETS, N_BASKETS) for n in range(4)
    ]


def assert_written_in_parts(stored_df, n_rows, at_most):
    rows_per_file = [
        count
        for _, count in stored_df.select(F.input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == n_rows and max(rows_per_file) <= at_most


def test_replace_snapshot_scales_partitions_with_row_count(
    spark, settings, output, prices, retailers
):
    with settings({"spark.shelfwise.taskRows": 16}):
        snapshot = replace_snapshot(
            Warehouse(spark, output), retailers, retailers, prices, date(2025, 3, 31)
        )
    assert_written_in_parts(snapshot.prices, 200, at_most=20)


def test_conflicting_prices_scales_partitions_with_row_count(settings, prices):
    increased_prices_df = prices.filter(f"{EAN} = 'p1'").withColumn(
        LIST_PRICE, F.col(LIST_PRICE) + 1
    )
    with settings({"spark.shelfwise.taskRows": 12}):
        result = conflicting_prices(prices.union(increased_prices_df))
    assert max_shuffle_partitions(result) == 17
    assert sorted(collect_rows(result)) == [
        (str(n), "1", "1", "p1", 2, 2, 10 + n, 11 + n) for n in range(4)
    ]


def test_snapshot_with_single_hot_key_is_split_across_files(
    spark, settings, output, prices, retailers
):
    skewed_df = prices.withColumn(EAN, F.lit("hot")).repartition(10)
    with settings({"spark.shelfwise.taskRows": 20}):
        snapshot = replace_snapshot(
            Warehouse(spark, output), retailers, retailers, skewed_df, date(2025, 3, 31)
        )
    assert_written_in_parts(snapshot.prices, 200, at_most=20)


def test_win_shares_scales_partitions_with_log_size(spark, settings, prices, retailers):
    with settings(SMALL_TASK_SETTINGS):
        result = baskets.win_shares(
            make_basket_log(spark, "p1", "p2"), prices, retailers
        )
    assert max_shuffle_partitions(result) == 20
    expected = [
        (f"c{n}", N_BASKETS, N_BASKETS * (n == 0), float(n == 0), N_BASKETS * 2 * n)
        for n in range(4)
    ]
    assert sorted(collect_rows(result)) == expected


def test_clustered_write_scales_partitions_with_row_count(
    spark, settings, output, prices
):
    with settings({"spark.shelfwise.taskRows": 16}):
        stored_df = Warehouse(spark, output).replace("precios", prices, cluster_by=EAN)
    assert_written_in_parts(stored_df, 200, at_most=20)


def test_quotes_are_not_shuffled_by_chain(spark, settings, prices, retailers):
    with settings(CHAINS_ONLY_BROADCAST_SETTINGS):
        result = baskets.quote_baskets(
            make_basket_log(spark, "p1", "p2"), best_prices(prices, retailers)
        ).drop("eans")
        assert not re.search(
            f"Exchange hashpartitioning.*({CHAIN_NAME}|chain_no)",
            get_executed_plan(result),
        )
        assert sorted(collect_rows(result)) == repeat_for_each_basket(
            (4, "c0", 20, "quoted")
        )
