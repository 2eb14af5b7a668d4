"""Multi-chain analysis: cheapest chain pairs, multi-stop routes and pairwise price comparisons.

Spark aggregates each product's best prices into one row, with at most one offer per chain, and each
basket's products into one row. Combinations are then evaluated within each task, vectorized across
baskets, which avoids shuffling a row for every candidate chain pair.

Chains are encoded as integer indices in name order. A price matrix has one row per product and one
column per chain. Prices are stored exactly as fixed-point integer units, with 0 for a missing price.
"""

from collections.abc import Callable, Iterator
from decimal import Decimal
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import BEST_PRICE, CHAIN_NAME, EAN, POSITION
from shelfwise.functions.money import (
    MONEY_SUM_TYPE,
    MONEY_TOTAL_TYPE,
    UNITS_PER_PESO,
    to_units,
)
from shelfwise.operators.baskets import (
    BASKET,
    to_item_sets,
    select_comparable_baskets,
    explode_items,
)
from shelfwise.operators.offers import best_prices
from shelfwise.plans.partitions import spread
from shelfwise.plans.ranking import numbered_small
from shelfwise.plans.scratch import Staged, stage_lookup_table, stage

_UNITS_PER_CENT = UNITS_PER_PESO // 100
_UNIT_DIGITS = 30
_UNITS = f"decimal({_UNIT_DIGITS},0)"

# Target number of matrix cells per chunk of baskets, chosen so the matrix fits in the CPU cache.
_MATRIX_CELLS = 1 << 17

# Maps (baskets, price matrix of their priced items, matrix row count per basket) to result batches.
Solver = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]]


def best_two_chains(
    baskets: DataFrame, prices: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Find the cheapest chain pair for each basket that costs less at two chains than at any single chain.

    ``single_total`` is null if no single chain stocks every item.
    """
    chains = _number_chains(retailers)
    basket_offers = _with_offers(
        select_comparable_baskets(baskets.filter(F.size("eans") > 1)),
        prices,
        retailers,
        chains,
    )
    result_schema = (
        f"chain_a bigint, chain_b bigint, pair_total {_UNITS}, single_total {_UNITS}"
    )
    pairs = _apply_solver(
        basket_offers.filter(F.size("products") == F.col("n_items")),
        chains,
        _find_best_pairs,
        result_schema,
    )
    totals = [
        _units_to_pesos(name, MONEY_TOTAL_TYPE)
        for name in ("pair_total", "single_total")
    ]
    return _with_chain_names(pairs, chains, "chain_a", "chain_b").select(
        BASKET, "chain_a", "chain_b", *totals
    )


def plan_chain_routes(
    baskets: DataFrame, prices: DataFrame, retailers: DataFrame
) -> DataFrame:
    """Plan a short route of chains for each basket using greedy set cover.

    Each stop is the chain that stocks the most remaining items; ties are broken by lowest subtotal, then name.
    Items with no price at any chain are still counted in ``n_open`` after the last stop.
    """
    chains = _number_chains(retailers)
    basket_offers = _with_offers(
        spread(to_item_sets(baskets), BASKET), prices, retailers, chains
    )
    result_schema = f"stop_no int, {CHAIN_NAME} bigint, n_bought bigint, subtotal {_UNITS}, n_open bigint"
    stops = _with_chain_names(
        _apply_solver(basket_offers, chains, _greedy_set_cover, result_schema),
        chains,
        CHAIN_NAME,
    )
    return stops.select(
        BASKET,
        "stop_no",
        CHAIN_NAME,
        "n_bought",
        _units_to_pesos("subtotal", MONEY_SUM_TYPE),
        "n_open",
    )


def compare_chain_pairs(prices: DataFrame, retailers: DataFrame) -> DataFrame:
    """Compare each chain pair on shared products: how often each is cheaper, and the geometric mean price ratio."""
    chains = _number_chains(retailers)
    count_columns = ["n_common", "n_a_cheaper", "n_b_cheaper", "n_equal"]
    schema = f"chain_a bigint, chain_b bigint, {' bigint, '.join(count_columns)} bigint, log_ratio double"
    offers = _offers_by_product(prices, retailers, chains).select("offers")
    partial_stats = offers.mapInArrow(
        partial(_compute_pair_stats, chains.n_rows), schema
    )
    price_ratio = F.exp(F.sum("log_ratio") / F.sum("n_common")).alias("price_ratio")
    pair_stats = partial_stats.groupBy("chain_a", "chain_b").agg(
        *[F.sum(name).alias(name) for name in count_columns], price_ratio
    )
    return _with_chain_names(pair_stats, chains, "chain_a", "chain_b").select(
        pair_stats.columns
    )


def _number_chains(retailers: DataFrame) -> Staged:
    """Assign each chain ``name`` a zero-based ``number``, in code point order with nulls last."""
    ordered = numbered_small(retailers.select(CHAIN_NAME).distinct(), [], [CHAIN_NAME])
    return stage(
        ordered.select(
            F.col(CHAIN_NAME).alias("name"), (F.col(POSITION) - 1).alias("number")
        )
    )


def _with_chain_names(df: DataFrame, chains: Staged, *columns: str) -> DataFrame:
    for column in columns:
        df = (
            df.join(chains.for_join().toDF("name", column), column)
            .drop(column)
            .withColumnRenamed("name", column)
        )
    return df


def _units_to_pesos(column: str, data_type: str) -> Column:
    return (F.col(column) * (1 / Decimal(UNITS_PER_PESO))).cast(data_type).alias(column)


def _offers_by_product(
    prices: DataFrame, retailers: DataFrame, chains: Staged
) -> DataFrame:
    indexed_retailers = retailers.join(
        chains.for_join().toDF("_name", "_number"),
        F.col(CHAIN_NAME).eqNullSafe(F.col("_name")),
    )
    chain_prices = best_prices(
        prices, indexed_retailers.withColumn(CHAIN_NAME, F.col("_number"))
    )
    return chain_prices.groupBy(EAN).agg(
        F.collect_list(F.struct(CHAIN_NAME, to_units(F.col(BEST_PRICE)))).alias(
            "offers"
        )
    )


def _with_offers(
    baskets: DataFrame, prices: DataFrame, retailers: DataFrame, chains: Staged
) -> DataFrame:
    """Collect the offers for each basket's priced items into ``products``, dropping baskets that have none."""
    priced_items = explode_items(baskets).join(
        stage_lookup_table(_offers_by_product(prices, retailers, chains)), EAN
    )
    return priced_items.groupBy(BASKET, "n_items").agg(
        F.collect_list("offers").alias("products")
    )


def _apply_solver(
    baskets: DataFrame, chains: Staged, solve: Solver, result_schema: str
) -> DataFrame:
    return baskets.mapInArrow(
        partial(_solve_batches, solve, chains.n_rows),
        f"{BASKET} bigint, {result_schema}",
    )


def _solve_batches(
    solve: Solver, n_chains: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["products"].value_lengths().to_numpy().astype(np.int64)
        chunk_bounds = np.flatnonzero(
            np.diff(np.cumsum(sizes) * n_chains // _MATRIX_CELLS, prepend=-1, append=-1)
        )
        for start, end in pairwise(chunk_bounds):
            baskets = batch[start:end]
            matrix = _build_price_matrix(baskets["products"].flatten(), n_chains)
            # Fall back to Python integers when extreme prices could overflow int64.
            fits_int64 = (int(matrix.max()) + UNITS_PER_PESO) * int(
                sizes[start:end].max()
            ) ** 2 < 2**62
            yield from solve(
                baskets,
                matrix if fits_int64 else matrix.astype(object),
                sizes[start:end],
            )


def _build_price_matrix(products: pa.ListArray, n_chains: int) -> np.ndarray:
    chain_indices, price_units = products.flatten().flatten()
    matrix = np.zeros((len(products), n_chains), np.int64)
    row_indices = np.repeat(
        np.arange(len(products)), products.value_lengths().to_numpy()
    )
    matrix[row_indices, chain_indices.to_numpy()] = price_units.to_numpy()
    return matrix


def _sum_per_basket(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum the rows of ``values`` that belong to each basket."""
    return np.add.reduceat(values, np.cumsum(sizes) - sizes)


def _find_best_pairs(
    baskets: pa.RecordBatch, matrix: np.ndarray, sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    # Fill missing prices with a penalty above any complete basket's total, so incomplete options are never selected.
    penalty = (
        int(matrix.max()) * int(sizes.max()) // UNITS_PER_PESO + 2
    ) * UNITS_PER_PESO
    filled = np.where(matrix > 0, matrix, np.array(penalty, matrix.dtype))

    def compute_totals(prices: np.ndarray) -> np.ndarray:
        return (
            (_sum_per_basket(prices, sizes) + _UNITS_PER_CENT // 2)
            // _UNITS_PER_CENT
            * _UNITS_PER_CENT
        )

    single_totals = compute_totals(filled).min(axis=1, initial=penalty)
    best_totals, (chain_a, chain_b) = single_totals.copy(), np.zeros(
        (2, len(sizes)), np.int64
    )
    # Only a strictly lower total replaces the current best, so ties go to the first pair in name order.
    for a in range(matrix.shape[1] - 1):
        pair_totals = compute_totals(np.minimum(filled[:, [a]], filled[:, a + 1 :]))
        improved = np.flatnonzero(pair_totals.min(axis=1) < best_totals)
        b_offsets = pair_totals[improved].argmin(axis=1)
        best_totals[improved], chain_a[improved], chain_b[improved] = (
            pair_totals[improved, b_offsets],
            a,
            a + 1 + b_offsets,
        )
    pair_columns = {
        "chain_a": chain_a,
        "chain_b": chain_b,
        "pair_total": _to_units_array(best_totals),
    }
    yield pa.record_batch(
        {
            BASKET: baskets[BASKET],
            **pair_columns,
            "single_total": _to_units_array(
                single_totals, missing=single_totals == penalty
            ),
        }
    ).filter(best_totals < single_totals)


def _greedy_set_cover(
    baskets: pa.RecordBatch, matrix: np.ndarray, sizes: np.ndarray
) -> Iterator[pa.RecordBatch]:
    basket_indices = np.repeat(np.arange(len(sizes)), sizes)
    n_remaining = baskets["n_items"].to_numpy().astype(np.int64)
    for stop_no in count(1):
        active_baskets, sizes = np.unique(basket_indices, return_counts=True)
        if not len(active_baskets):
            return
        counts = _sum_per_basket(matrix > 0, sizes)
        subtotals = _sum_per_basket(matrix, sizes)
        n_bought = counts.max(axis=1)
        selected_chains = np.where(
            counts == n_bought[:, None], subtotals, subtotals.max(keepdims=True) + 1
        ).argmin(axis=1)
        n_remaining[active_baskets] -= n_bought
        yield pa.record_batch(
            {
                BASKET: baskets[BASKET].take(active_baskets),
                "stop_no": np.full(len(active_baskets), stop_no, np.int32),
                CHAIN_NAME: selected_chains,
                "n_bought": n_bought,
                "subtotal": _to_units_array(
                    subtotals[np.arange(len(active_baskets)), selected_chains]
                ),
                "n_open": n_remaining[active_baskets],
            }
        )
        is_uncovered = (
            matrix[np.arange(len(matrix)), np.repeat(selected_chains, sizes)] == 0
        )
        matrix = matrix[is_uncovered]
        basket_indices = basket_indices[is_uncovered]


def _to_units_array(values: np.ndarray, missing: np.ndarray | None = None) -> pa.Array:
    decimal_type = pa.decimal128(_UNIT_DIGITS)
    return pa.array(
        values, decimal_type if values.dtype == object else None, mask=missing
    ).cast(decimal_type)


def _compute_pair_stats(
    n_chains: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates for each chain pair, one batch of products at a time."""
    for batch in batches:
        matrix = _build_price_matrix(batch["offers"], n_chains)
        for a in range(n_chains - 1):
            prices_a, prices_b = np.hsplit(matrix[matrix[:, a] > 0, a:], [1])
            is_shared = prices_b > 0
            yield pa.record_batch(
                {
                    "chain_a": np.full(prices_b.shape[1], a),
                    "chain_b": np.arange(a + 1, n_chains),
                    "n_common": is_shared.sum(axis=0),
                    "n_a_cheaper": (prices_a < prices_b).sum(axis=0),
                    "n_b_cheaper": (is_shared & (prices_b < prices_a)).sum(axis=0),
                    "n_equal": (prices_a == prices_b).sum(axis=0),
                    "log_ratio": np.log(
                        prices_a / np.where(is_shared, prices_b, prices_a)
                    ).sum(axis=0),
                }
            ).filter(is_shared.any(axis=0))
