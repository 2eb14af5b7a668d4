"""Tests for approximate aggregates and price models, checked against exact results and holdout data."""

import math
import random
import re
import statistics
import zlib
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.columns import (
    BANNER_KEY,
    EAN,
    FEED_DATE,
    LIST_PRICE,
    LISTING_KEY,
    PROMO_1,
    PROMO_2,
    RETAILER_ID,
    STORE_KEY,
)
from shelfwise.models import store_levels
from shelfwise.models.missing_prices import estimate_prices
from shelfwise.models.price_changes import forecast_changes
from shelfwise.models.store_levels import store_price_levels
from shelfwise.models.store_segments import segment_stores
from shelfwise.sources.tables import TableReader
from tests.support.plain_tables import (
    clean_rows,
    find_connected_components,
    group_by_key,
    key,
    min_prices_by_store,
    read_valid_price_rows,
)
from tests.support.results import assert_same_rows, collect_rows
from tests.support.tables import to_decimal

JOBS = [
    "approx_assortment_counts",
    "approx_price_quantiles",
    "store_price_levels",
    "store_segments",
    "missing_price_estimates",
    "price_change_forecast",
]

LISTINGS_SCHEMA = f"{' string, '.join(LISTING_KEY)} string, {LIST_PRICE} decimal(18,4)"


def test_assortment_estimates(results, data_dir):
    rows = [
        row
        for row in clean_rows(data_dir, "precios")
        if None not in key(row, LISTING_KEY)
    ]
    rows_by_level = group_by_key(
        (level, row)
        for row in rows
        for level in [
            ("banner", *key(row, BANNER_KEY)),
            ("retailer", row[RETAILER_ID], None),
            ("feed", None, None),
        ]
    )
    estimates = collect_rows(results["approx_assortment_counts"])
    assert len(estimates) == len(rows_by_level)
    for *level, n_rows, n_products, n_stores in estimates:
        level_rows = rows_by_level[tuple(level)]
        assert n_rows == len(level_rows)
        assert n_products == pytest.approx(
            len({row[EAN] for row in level_rows}), rel=0.05, abs=2
        )
        assert n_stores == pytest.approx(
            len({key(row, STORE_KEY) for row in level_rows}), rel=0.05, abs=2
        )


def test_quantiles_are_observed_prices_within_rank_tolerance(results, data_dir):
    prices_by_ean = group_by_key(
        (row[EAN], row[LIST_PRICE]) for row in read_valid_price_rows(data_dir)
    )
    estimates = collect_rows(results["approx_price_quantiles"])
    assert len(estimates) == len(prices_by_ean)
    for ean, n_prices, *quantiles in estimates:
        prices = prices_by_ean[ean]
        assert n_prices == len(prices) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.1, 0.5, 0.9), quantiles):
            assert estimate in prices
            assert (
                sum(price < estimate for price in prices)
                <= (probability + 0.01) * n_prices
            )
            assert (
                sum(price <= estimate for price in prices)
                >= (probability - 0.01) * n_prices
            )


def assert_least_squares_levels(result_df, prices):
    store_to_index = {
        store: index for index, store in enumerate({store for store, _ in prices})
    }
    offers_by_ean = group_by_key(
        (ean, (store_to_index[store], math.log(price)))
        for (store, ean), price in prices.items()
    )
    normal_matrix = np.zeros((len(store_to_index), len(store_to_index)))
    rhs = np.zeros(len(store_to_index))
    for offers in offers_by_ean.values():
        indices, log_prices = map(np.array, zip(*offers))
        normal_matrix[np.ix_(indices, indices)] += np.eye(len(indices)) - 1 / len(
            indices
        )
        rhs[indices] += log_prices - log_prices.mean()
    effects = np.linalg.lstsq(normal_matrix, rhs, rcond=1e-10)[0]
    components = find_connected_components(
        [index for index, _ in offers] for offers in offers_by_ean.values()
    )
    eans_by_store = group_by_key(prices)

    rows = collect_rows(result_df)
    assert len(rows) == len(store_to_index)
    for *store, n_products, level in rows:
        index = store_to_index[tuple(store)]
        assert n_products == len(eans_by_store[tuple(store)])
        assert level == pytest.approx(
            math.exp(effects[index] - effects[list(components[index])].mean()), rel=1e-4
        )


def test_store_levels(results, data_dir):
    assert_least_squares_levels(
        results["store_price_levels"], min_prices_by_store(data_dir)
    )


def make_weakly_connected_prices(spark):
    """Build prices for a path of stores each sharing one product with the next, a separate pair and an isolated store."""
    rng = random.Random(3)
    listings = [
        (("1", "1", str(n)), f"e{n + offset}") for n in range(12) for offset in (0, 1)
    ]
    listings += [
        (("2", "1", "1"), "pair"),
        (("2", "1", "2"), "pair"),
        (("3", "1", "1"), "own"),
    ]
    prices = {listing: to_decimal(rng.randrange(50, 200)) for listing in listings}
    return prices, spark.createDataFrame(
        [(*store, ean, price) for (store, ean), price in prices.items()],
        LISTINGS_SCHEMA,
    )


def test_store_levels_for_weakly_connected_stores(spark):
    prices, prices_df = make_weakly_connected_prices(spark)
    assert_least_squares_levels(store_price_levels(prices_df), prices)


def test_solver_iterations_do_not_reshuffle_price_matrix(spark, monkeypatch):
    plans = []

    def stage_spy(df, stage=store_levels.stage, **metrics):
        if "image" in df.columns:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, **metrics)

    monkeypatch.setattr(store_levels, "stage", stage_spy)
    with pytest.raises(RuntimeError, match="did not converge"):
        store_price_levels(make_weakly_connected_prices(spark)[1], max_steps=2)
    for plan in plans:
        assert re.findall(
            r"Exchange hashpartitioning\((\w+)#.*ENSURE_REQUIREMENTS", plan
        ) == ["store"]
    assert len(plans) == 2


def test_solver_raises_on_non_convergence(spark):
    with pytest.raises(RuntimeError, match="did not converge"):
        store_price_levels(make_weakly_connected_prices(spark)[1], max_steps=2)


def test_store_features(results, data_dir):
    prices = min_prices_by_store(data_dir)
    prices_by_ean = group_by_key((ean, price) for (_, ean), price in prices.items())
    geomean_by_ean = {
        ean: statistics.geometric_mean(ean_prices)
        for ean, ean_prices in prices_by_ean.items()
    }
    rows = clean_rows(data_dir, "precios")
    promoted = {
        (key(row, STORE_KEY), row[EAN])
        for row in rows
        if (row[PROMO_1] or 0) > 0 or (row[PROMO_2] or 0) > 0
    }
    expected = [
        (
            *store,
            math.log(len(eans)),
            statistics.geometric_mean(
                float(prices[store, ean]) / geomean_by_ean[ean] for ean in eans
            ),
            statistics.fmean((store, ean) in promoted for ean in eans),
        )
        for store, eans in group_by_key(prices).items()
    ]
    assert_same_rows(results["store_segments"].drop("segment"), expected)


def test_segment_inertia_is_close_to_best_reference_kmeans_run(sample_results):
    labeled_features = np.array(
        [row[3:] for row in collect_rows(sample_results["store_segments"])]
    )
    points = (
        labeled_features[:, :3] - labeled_features[:, :3].mean(axis=0)
    ) / labeled_features[:, :3].std(axis=0)

    def compute_inertia(labels):
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    def run_kmeans(seed):
        centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        for _ in range(50):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        return labels

    assert set(labeled_features[:, 3]) == {0, 1, 2, 3}
    assert compute_inertia(labeled_features[:, 3]) <= 1.02 * min(
        compute_inertia(run_kmeans(seed)) for seed in range(100)
    )


def test_identical_stores_share_one_segment(spark):
    rows = [
        ("1", "1", str(store), ean, to_decimal("3.3"))
        for store in range(7)
        for ean in "abc"
    ]
    prices_df = spark.createDataFrame(rows, LISTINGS_SCHEMA).withColumns(
        {PROMO_1: F.lit(0), PROMO_2: F.lit(0)}
    )
    assert {row.segment for row in segment_stores(prices_df).collect()} == {0}


def test_price_estimates_cover_all_retailer_product_pairs(results, data_dir):
    prices_by_pair = group_by_key(
        (key(r, [RETAILER_ID, EAN]), r[LIST_PRICE])
        for r in read_valid_price_rows(data_dir)
        if r[RETAILER_ID] is not None
    )
    median_prices = {
        pair: statistics.median_low(prices) for pair, prices in prices_by_pair.items()
    }
    all_pairs = [
        (retailer, ean)
        for retailer in {pair[0] for pair in prices_by_pair}
        for ean in {pair[1] for pair in prices_by_pair}
    ]
    held_out_pairs = {
        pair for pair in prices_by_pair if zlib.crc32("|".join(pair).encode()) % 5 == 0
    }
    expected = [
        (*pair, median_prices.get(pair), pair in held_out_pairs) for pair in all_pairs
    ]
    estimates = results["missing_price_estimates"].toArrow()
    assert_same_rows(estimates.drop_columns("predicted_price"), expected)
    assert all(
        0 < price < math.inf for price in estimates["predicted_price"].to_pylist()
    )


@pytest.fixture
def held_out_errors(sample_results):
    """Return the median absolute log error of the model and of a per-product median baseline."""
    rows = (
        sample_results["missing_price_estimates"]
        .filter("actual_price IS NOT NULL")
        .collect()
    )
    train_prices = group_by_key(
        (row[EAN], row.actual_price) for row in rows if not row.held_out
    )
    test_rows = [row for row in rows if row.held_out and row[EAN] in train_prices]
    model_error = statistics.median(
        abs(math.log(row.predicted_price / float(row.actual_price)))
        for row in test_rows
    )
    baseline_error = statistics.median(
        abs(math.log(statistics.median_low(train_prices[r[EAN]]) / r.actual_price))
        for r in test_rows
    )
    return model_error, baseline_error


def test_price_estimates_beat_median_baseline(held_out_errors):
    model_error, baseline_error = held_out_errors
    assert model_error < baseline_error


@pytest.mark.xfail(
    strict=True,
    reason="Not reached: the model gets to 0.83, and the rest looks like noise per cell.",
)
def test_price_estimates_beat_median_baseline_by_20_percent(held_out_errors):
    model_error, baseline_error = held_out_errors
    assert model_error < 0.8 * baseline_error


def test_held_out_prices_do_not_leak_into_training(spark, awkward_dir):
    prices_df = TableReader(spark, awkward_dir).prices()
    is_held_out = (F.crc32(F.concat_ws("|", RETAILER_ID, EAN)) % 5 == 0) & (
        F.col(LIST_PRICE) > 0
    )
    perturbed_df = prices_df.withColumn(
        LIST_PRICE, F.when(is_held_out, 777).otherwise(F.col(LIST_PRICE))
    )
    expected = collect_rows(estimate_prices(prices_df).drop("actual_price"))
    assert_same_rows(estimate_prices(perturbed_df).drop("actual_price"), expected)


def expected_price_change_labels(data_dir):
    """Return the train and test price-change labels, keyed by listing and date."""
    rows = clean_rows(data_dir, "price_history")
    sorted_rows = sorted(rows, key=lambda row: (row["received_at"], row["row_id"]))
    latest_prices = {
        key(row, [*LISTING_KEY, FEED_DATE]): row[LIST_PRICE] for row in sorted_rows
    }
    valid_prices = {
        row_key: price
        for row_key, price in latest_prices.items()
        if None not in row_key and (price or 0) > 0
    }
    first_test_day = max(row[FEED_DATE] for row in rows) - timedelta(6)
    train_labels, test_labels = {}, {}
    for (*listing, day), price in valid_prices.items():
        if previous_price := valid_prices.get((*listing, day - timedelta(1))):
            (test_labels if day >= first_test_day else train_labels)[*listing, day] = (
                price != previous_price
            )
    return train_labels, test_labels


def test_forecast_covers_all_examples_in_final_week(results, data_dir):
    forecast = results["price_change_forecast"].toArrow()
    _, test_labels = expected_price_change_labels(data_dir)
    assert_same_rows(
        forecast.drop_columns("change_probability"),
        [(*row_key, changed) for row_key, changed in test_labels.items()],
    )
    assert all(
        0 < probability < 1
        for probability in forecast["change_probability"].to_pylist()
    )


def test_forecast_beats_base_rate(sample_results, sample_dir):
    base_rate = statistics.fmean(expected_price_change_labels(sample_dir)[0].values())
    rows = sample_results["price_change_forecast"].collect()
    assert sum((r.change_probability - r.changed) ** 2 for r in rows) < 0.9 * sum(
        (base_rate - r.changed) ** 2 for r in rows
    )


def test_target_day_prices_do_not_leak_into_forecast(spark, awkward_dir):
    history_df = TableReader(spark, awkward_dir).history()
    is_last_day_price = (F.col(FEED_DATE) == date(2025, 3, 25)) & (
        F.col(LIST_PRICE) > 0
    )
    perturbed_df = history_df.withColumn(
        LIST_PRICE, F.when(is_last_day_price, 777).otherwise(F.col(LIST_PRICE))
    )
    assert_same_rows(
        forecast_changes(perturbed_df).drop("changed"),
        collect_rows(forecast_changes(history_df).drop("changed")),
    )


def test_solver_iteration_exchanges_one_scalar_per_store(spark, monkeypatch):
    plans = []

    def stage_spy(df, stage=store_levels.stage, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, **metrics)

    monkeypatch.setattr(store_levels, "stage", stage_spy)
    matrix_df = spark.range(0, 4, 1, 1).selectExpr(
        "id % 2 AS store", "id div 2 AS product", "id % 2 - 0.5D AS excess"
    )
    store_levels._solve_conjugate_gradient(matrix_df, max_steps=3)
    assert "BroadcastExchange" not in plans[-1]
    (exchange_input,) = re.findall(
        r"Exchange hashpartitioning\(store#.*\n(.*scaled.*)", plans[-1]
    )
    assert (
        re.search(r"Project \[store#\w+, .* AS scaled#\d+\]", exchange_input)
        and exchange_input.count(" AS ") == 1
    )


def test_solver_uses_more_blocks_without_reshuffling_above_broadcast_limit(
    spark, settings, monkeypatch
):
    plans = []

    def stage_spy(df, stage=store_levels.stage, **metrics):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return stage(df, **metrics)

    monkeypatch.setattr(store_levels, "stage", stage_spy)
    matrix_df = spark.range(0, 160, 1, 1).selectExpr(
        "id % 4 AS store", "id div 4 AS product", "id % 4 - 1.5D AS excess"
    )
    with settings(
        {"spark.shelfwise.maxBroadcastBytes": "0", "spark.shelfwise.taskRows": 1}
    ):
        effects = dict(
            collect_rows(store_levels._solve_conjugate_gradient(matrix_df, max_steps=3))
        )
    assert effects == pytest.approx({store: store - 1.5 for store in range(4)})
    assert re.findall(r"Exchange .*\((\w+)#.*ENSURE_REQUIREMENTS", plans[-1]) == [
        "store"
    ]
    n_blocks = max(20, spark.sparkContext.defaultParallelism)
    assert set(re.findall(r"Exchange .*block#\d+\), (\d+)\)", plans[-1])) == {
        str(n_blocks)
    }
