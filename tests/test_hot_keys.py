"""Tests that jobs handle data skew when one key holds a third of the rows and no table is small enough to broadcast."""

import random
import re

import pytest
from pyspark.sql import functions as F

from shelfwise.columns import (
    BANNER_KEY,
    CHAIN_NAME,
    DESCRIPTION,
    EAN,
    LIST_PRICE,
    STORE_KEY,
    STORE_NAME,
    STORE_TYPE,
)
from shelfwise.jobs import discover_jobs
from shelfwise.operators import baskets, extract, offers, quality, search, search_log
from shelfwise.plans.literals import literal_table
from shelfwise.plans.ranking import top_n_per_group
from shelfwise.sources.archives import unpack
from tests.support.results import assert_same_rows, collect_rows
from tests.support.small_feed import (
    MONDAY,
    PRICES_HEADER,
    archive,
    bundle,
    make_downloads_df,
)

# Lower the thresholds so Spark plans these small tables as it would very large ones.
SIMULATED_SCALE_SETTINGS = {
    "spark.shelfwise.maxBroadcastBytes": "2k",
    "spark.sql.autoBroadcastJoinThreshold": "2k",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


@pytest.fixture(scope="module")
def prices(spark):
    return spark.range(0, 30_000, 1, 8).selectExpr(
        "'1' AS id_comercio",
        "'1' AS id_bandera",
        "if(id % 3 = 1, 'hot', string(id % 500)) AS id_sucursal",
        f"if(id % 3 = 0, 'hot', string(id % 2000)) AS {EAN}",
        f"concat('leche ', {EAN}) AS {DESCRIPTION}",
        f"cast(if(id % 7 = 0, 1000, 1) * (10 + id / 10000) AS decimal(18, 4)) AS {LIST_PRICE}",
    )


@pytest.fixture(scope="module")
def retailers(spark):
    return literal_table(
        spark,
        [("1", "1", "Alfa")],
        f"{' string, '.join(BANNER_KEY)} string, {CHAIN_NAME} string",
    )


@pytest.fixture
def final_plan(settings, capsys):
    """Run a job at simulated scale, assert that its results are unchanged, and return the final executed plan."""

    def run(job) -> str:
        expected = collect_rows(job())
        with settings(SIMULATED_SCALE_SETTINGS):
            result_df = job()
            assert_same_rows(result_df, expected)
            result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run


def test_large_archive_member_is_parsed_in_parallel(spark):
    # The file is synthetic; random descriptions keep it large after compression.
    rng, n_records = random.Random(10), 120_000
    text = PRICES_HEADER + "".join(
        f"1|1|1|{i}|5|{rng.randbytes(70).hex()}\n" for i in range(n_records)
    )
    catalog_df = extract.catalog(
        unpack(make_downloads_df(spark, {1: (MONDAY, archive(bundle(productos=text)))}))
    )
    counts_df = (
        catalog_df.filter(f"{EAN} = row_no - 1")
        .select(F.spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
    )
    partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == n_records and max(partition_sizes) < 0.3 * n_records


@pytest.mark.parametrize(
    "name", ["extract_catalog", "search_to_basket", "word_search", "store_price_levels"]
)
def test_large_table_plan_returns_same_rows(
    spark, settings, runs_over, awkward_dir, name
):
    expected = collect_rows(runs_over(awkward_dir).including([name])[name])
    with settings({"spark.shelfwise.maxBroadcastBytes": "0"}):
        assert_same_rows(discover_jobs()[name](spark, awkward_dir), expected)


def test_hot_store_key_uses_skew_join(final_plan, prices, retailers):
    stores_df = prices.selectExpr(
        *STORE_KEY, f"'Centro' AS {STORE_NAME}", f"'Hiper' AS {STORE_TYPE}"
    )
    assert "skew=true" in final_plan(
        lambda: offers.priced_offers(prices, retailers, stores_df)
    )


def test_hot_product_key_uses_skew_join(final_plan, prices):
    assert "skew=true" in final_plan(lambda: quality.price_outliers(prices))


def test_product_in_every_basket_uses_skew_join(spark, final_plan, prices, retailers):
    baskets_df = spark.range(10_000).selectExpr(
        "id AS basket_id", "array('hot', string(id % 2000)) AS eans"
    )
    assert "skew=true" in final_plan(
        lambda: baskets.compare_baskets(baskets_df, prices, retailers)
    )


def test_hot_search_phrase_uses_skew_join(spark, final_plan, prices):
    searches_df = spark.range(0, 10_000, 1, 8).selectExpr(
        "id AS search_id",
        "if(id % 3 = 0, 'leche', string(id % 2000)) AS texto",
        "2 AS limite",
    )
    assert "skew=true" in final_plan(
        lambda: search_log.run_phrase_searches(searches_df, prices)
    )


def test_prices_are_aggregated_before_joining_large_product_list(
    final_plan, prices, retailers
):
    plan = final_plan(lambda: search.search_with_best_price(prices, retailers, "leche"))
    first_stage = plan[: plan.index("Range (")].rpartition("Exchange hashpartitioning")[
        2
    ]
    assert f"partial_min({LIST_PRICE}" in first_stage


def test_top_n_limits_skewed_group_before_shuffle(final_plan, prices):
    assert re.search(
        "WindowGroupLimit.*Partial",
        final_plan(lambda: top_n_per_group(prices, [EAN], [LIST_PRICE], 3)),
    )
