"""Cluster each banner's stores into price zones, the groups of stores that share a price list.

This is k-modes clustering. A zone's price for a product is the mode across its stores, and the objective
is to minimize mismatches: prices that differ from their zone's mode. Plain k-modes gets stuck in poor local
optima, so each banner is initialized with a thorough search on a bounded core: the stores with the most
products, and the most widely stocked products whose prices vary. The result is then refined on all stores and
products. Stores are reassigned to better zones, and an empty or the weakest zone is reseeded for a price list
that has no zone yet, until neither step reduces the mismatch count.

Prices are shuffled once, into blocks partitioned by banner and product. Each iteration joins the banner's
zone assignments to its blocks and shuffles only the resulting per-store counts. Banners advance
independently in every iteration, so none waits for another to converge.
"""

from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import BANNER_KEY, EAN, LIST_PRICE, POSITION, STORE_KEY, STORE_ID
from shelfwise.functions.money import to_units
from shelfwise.operators.offers import store_prices
from shelfwise.plans.partitions import spread, rows_per_task
from shelfwise.plans.ranking import top_n_per_group, most_frequent, numbered
from shelfwise.plans.scratch import Staged, stage_lookup_table, stage
from shelfwise.plans.sizes import row_bytes

_CORE_PRODUCTS = 999
_N_PERTURBATIONS = 16

_BANNER_SCHEMA = ", ".join(f"{name} string" for name in BANNER_KEY)
_BLOCK_ARRAYS = ["stores", "prices", "products"]


def assign_price_zones(
    prices: DataFrame, n_zones: int = 4, core_stores: int = 96
) -> DataFrame:
    """Return each store's ``zone`` within its banner, its ``n_products`` and its price mismatch count ``n_off``."""
    cells = stage(store_prices(prices))
    store_counts = numbered(
        cells.rows.groupBy(*STORE_KEY).agg(F.count("*").alias("n_products")),
        BANNER_KEY,
        [STORE_ID],
    )
    stores = stage(
        store_counts.withColumn("store", (F.col(POSITION) - 1).cast("int")).drop(
            POSITION
        )
    )
    blocks = _build_blocks(cells, stores)

    seeded_stores = stores.rows.join(
        _initialize_zones(cells.rows, stores.rows, n_zones, core_stores),
        STORE_KEY,
        "left",
    )
    state_types = {
        "best": "array<int>",
        "best_off": "bigint",
        "last_off": "bigint",
        "restart": "array<int>",
    }
    initial_zones = _assign_nearest_zones(blocks, n_zones, seeded_stores)
    searches = _stage_searches(
        initial_zones.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in state_types.items()}
        )
    )
    while (candidates := _select_assignments(searches, "zones")).n_bytes:
        scores = _score_assignments(_tallies(blocks, n_zones, candidates), n_zones)
        previous = searches
        searches = _stage_searches(_advance_searches(searches.rows, scores, n_zones))
        previous.release()
    store_stats = _tallies(blocks, n_zones, _select_assignments(searches, "best")).join(
        stores.for_join(), [*BANNER_KEY, "store"]
    )
    return store_stats.select(*STORE_KEY, "zone", "n_products", "n_off")


def _initialize_zones(
    cells: DataFrame, stores: DataFrame, n_zones: int, core_stores: int
) -> DataFrame:
    """Return initial zone assignments for each banner's core stores."""
    top_stores = stage_lookup_table(
        top_n_per_group(
            stores, BANNER_KEY, [F.desc("n_products"), STORE_ID], core_stores
        ).select(STORE_KEY)
    )
    top_store_prices = cells.join(top_stores, STORE_KEY)
    product_stats = top_store_prices.groupBy(*BANNER_KEY, EAN).agg(
        F.count("*").alias("n"), F.min(LIST_PRICE) < F.max(LIST_PRICE)
    )
    varying_products = product_stats.toDF(*BANNER_KEY, EAN, "n", "differs").where(
        "differs"
    )
    products = stage_lookup_table(
        top_n_per_group(
            varying_products, BANNER_KEY, [F.desc("n"), EAN], _CORE_PRODUCTS
        ).select(*BANNER_KEY, EAN)
    )
    cores = spread(
        top_store_prices.join(products, [*BANNER_KEY, EAN]), *BANNER_KEY
    ).groupBy(*BANNER_KEY)
    schema = f"{' string, '.join(STORE_KEY)} string, zone int"
    return stage_lookup_table(
        cores.applyInPandas(lambda core: _cluster_core_stores(core, n_zones), schema)
    )


def _stage_searches(searches: DataFrame) -> Staged:
    """Stage the per-banner search state, recording the size of each assignment column that may be joined to blocks."""
    size_metrics = {
        name: F.sum(
            F.when(
                F.isnotnull(name), row_bytes(searches.select(*BANNER_KEY, name).schema)
            )
        )
        for name in ("zones", "best")
    }
    return stage(searches, **size_metrics)


def _select_assignments(searches: Staged, name: str) -> Staged:
    """Select the assignment column ``name`` as ``zones``, dropping banners where it is null."""
    assignments = searches.rows.where(F.isnotnull(name)).select(
        *BANNER_KEY, F.col(name).alias("zones")
    )
    return replace(searches, rows=assignments, n_bytes=searches.figures[name] or 0)


def _advance_searches(
    searches: DataFrame, scores: DataFrame, n_zones: int
) -> DataFrame:
    """Update each banner's search state row from the score of its ``zones``. Null ``zones`` mark a finished search.

    Stores move to their best alternative zone while the mismatch count is below ``last_off``. The search then resumes
    from ``restart``, the ``best`` assignment so far with one zone reseeded, unless that has already been tried.
    """

    def improves_on(baseline_col: str) -> Column:
        return F.isnull(baseline_col) | (F.col("n_off") < F.col(baseline_col))

    def update_if_best(new_value: Column, name: str) -> Column:
        return (
            F.when(improves_on("best_off"), new_value)
            .otherwise(F.col(name))
            .alias(name)
        )

    reseeded = F.when(
        F.lit(n_zones > 1) & (F.col("n_off") > 0),
        F.transform("stores", _zone_after_reseeding),
    )
    reassigned = F.transform(
        "stores",
        lambda store: F.when(store["gain"] > 0, store["rival"]).otherwise(
            store["zone"]
        ),
    )
    should_reassign = improves_on("last_off") & (F.col("gain") > 0)
    scored = searches.join(scores.hint("merge"), BANNER_KEY, "left").withColumn(
        "restart", update_if_best(reseeded, "restart")
    )
    return scored.select(
        *BANNER_KEY,
        F.when(should_reassign, reassigned).otherwise(F.col("restart")).alias("zones"),
        update_if_best(F.col("zones"), "best"),
        update_if_best(F.col("n_off"), "best_off"),
        F.when(should_reassign, F.col("n_off")).alias("last_off"),
        F.when(should_reassign, F.col("restart")).alias("restart"),
    )


def _score_assignments(store_stats: DataFrame, n_zones: int) -> DataFrame:
    """Return each banner's ``n_off`` and ``stores``, with each store's best other zone (``rival``) and its ``gain``.

    Only products priced in the other zone count towards the gain, or zones with few products would attract stores.
    ``freed`` is the zone to reseed: an empty one if possible, otherwise the one whose stores lose least by leaving.
    ``founder`` is its new seed, the store with the most weighted mismatches. Each mismatch is weighted by the number of
    stores mismatching at the same price, so a price list shared by many small stores outweighs one large store's outliers.
    """

    def move_score(zone: int) -> Column:
        n_shared = F.col(f"n_shared_{zone}")
        fields = [
            F.col(f"gain_{zone}").alias("gain"),
            n_shared.alias("n_shared"),
            F.lit(zone).alias("rival"),
        ]
        return F.when((F.col("zone") != zone) & (n_shared > 0), F.struct(*fields))

    def removal_cost(zone: int) -> Column:
        is_member = F.col("zone") == zone
        loss = F.zeroifnull(F.sum(F.when(is_member, -F.col("gain"))))
        return F.struct(
            F.bool_or(is_member).alias("is_used"),
            loss.alias("loss"),
            F.lit(zone).alias("option"),
        )

    best_moves = store_stats.withColumn(
        "best", F.array_max(F.array(*map(move_score, range(n_zones))))
    )
    return (
        best_moves.select("*", "best.rival", "best.gain")
        .groupBy(*BANNER_KEY)
        .agg(
            F.sum("n_off").alias("n_off"),
            F.max("gain").alias("gain"),
            _collect_in_store_order("zone", "rival", "gain").alias("stores"),
            F.array_min(F.array(*map(removal_cost, range(n_zones))))["option"].alias(
                "freed"
            ),
            most_frequent(F.col("store"), F.col("weight")).alias("founder"),
        )
    )


def _zone_after_reseeding(store: Column) -> Column:
    """Return a scored store's zone after the ``freed`` zone is emptied and reseeded with the ``founder`` store."""
    seed_zone = F.when(store["store"] == F.col("founder"), F.col("freed"))
    return F.coalesce(
        seed_zone,
        F.when(store["zone"] == F.col("freed"), store["rival"]),
        store["zone"],
    )


def _collect_in_store_order(*fields: str | Column) -> Column:
    """Collect ``fields`` for a banner's stores into an array of structs ordered by store index."""
    return F.sort_array(F.collect_list(F.struct("store", *fields)))


def _assign_nearest_zones(
    blocks: DataFrame, n_zones: int, seeded_stores: DataFrame
) -> DataFrame:
    """Return ``zones`` per banner, assigning each store to the zone where it has the fewest mismatches.

    Ties keep the current zone. Stores with a null seed zone start in the placeholder zone ``n_zones``.
    """

    def distance(zone: int) -> Column:
        n_mismatches = -F.col(f"gain_{zone}")
        n_shared = F.col(f"n_shared_{zone}")
        sort_keys = [
            n_mismatches.alias("n_off"),
            (F.col("zone") != zone).alias("moves"),
            (-n_shared).alias("lack"),
        ]
        return F.when(n_shared > 0, F.struct(*sort_keys, F.lit(zone).alias("option")))

    def collect_assignments(stores: DataFrame, zone: Column) -> DataFrame:
        return stores.groupBy(*BANNER_KEY).agg(
            _collect_in_store_order(zone.alias("zone"))["zone"].alias("zones")
        )

    seeds = stage(
        collect_assignments(seeded_stores, F.coalesce("zone", F.lit(n_zones)))
    )
    nearest_zone = F.array_min(F.array(*map(distance, range(n_zones))))["option"]
    return collect_assignments(
        _tallies(blocks, n_zones, seeds, False), F.zeroifnull(nearest_zone)
    )


def _build_blocks(cells: Staged, stores: Staged) -> DataFrame:
    """Hash-partition each banner's prices by product into roughly task-sized blocks, one row each; see ``_pack_block``."""
    n_blocks = F.ceil(
        F.sum("n_products") / rows_per_task(cells.rows.sparkSession)
    ).alias("n_blocks")
    block_counts = stage_lookup_table(stores.rows.groupBy(*BANNER_KEY).agg(n_blocks))
    block = F.pmod(F.xxhash64(EAN), "n_blocks").alias("block")
    units = to_units(F.col(LIST_PRICE)).alias("units")
    bucketed = (
        cells.rows.join(stores.for_join(), STORE_KEY)
        .join(block_counts, BANNER_KEY)
        .select(*BANNER_KEY, block, "store", EAN, units)
    )
    groups = spread(bucketed, *BANNER_KEY, "block", n_rows=cells.n_rows).groupBy(
        *BANNER_KEY, "block"
    )
    schema = ", ".join([_BANNER_SCHEMA, *[f"{name} binary" for name in _BLOCK_ARRAYS]])
    return stage(groups.applyInArrow(_pack_block, schema)).rows


def _pack_block(cells: pa.Table) -> pa.Table:
    """Pack a block into one row, dictionary-encoding its distinct prices in (product, amount) order.

    ``stores`` and ``prices`` hold each input row's store and price index. ``products`` maps price index to product.
    """
    products = cells[EAN].combine_chunks().dictionary_encode().indices.to_numpy()
    units = cells["units"].to_numpy()
    order = np.lexsort((units, products))
    products, units = products[order], units[order]
    is_new_price = np.r_[
        True, (products[1:] != products[:-1]) | (units[1:] != units[:-1])
    ]
    arrays = [
        cells["store"].to_numpy()[order],
        np.cumsum(is_new_price) - 1,
        products[is_new_price],
    ]
    packed = {
        name: [values.astype("<i4").tobytes()]
        for name, values in zip(_BLOCK_ARRAYS, arrays)
    }
    return pa.table({name: cells[name][:1] for name in BANNER_KEY} | packed)


def _tallies(
    blocks: DataFrame, n_zones: int, lists: Staged, is_placed: bool = True
) -> DataFrame:
    """Sum ``_compute_block_stats`` per store across blocks, for the banners with zone assignments in ``lists``."""
    stat_cols = [
        "n_off",
        "weight",
        *[f"{name}_{zone}" for zone in range(n_zones) for name in ("n_shared", "gain")],
    ]

    def compute_partition_stats(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                arrays = [
                    np.frombuffer(batch[name][row].as_py(), "<i4").astype(np.intp)
                    for name in _BLOCK_ARRAYS
                ]
                stats = _compute_block_stats(
                    *arrays, batch["zones"][row].values.to_numpy(), n_zones, is_placed
                )
                banner = {
                    name: pa.repeat(batch[name][row], len(stats["store"]))
                    for name in BANNER_KEY
                }
                yield pa.record_batch(banner | stats)

    schema = ", ".join(
        [
            _BANNER_SCHEMA,
            "store int, zone int",
            *[f"{name} bigint" for name in stat_cols],
        ]
    )
    block_stats = blocks.join(lists.for_join(), BANNER_KEY).mapInArrow(
        compute_partition_stats, schema
    )
    return block_stats.groupBy(*BANNER_KEY, "store", "zone").agg(
        *[F.sum(name).alias(name) for name in stat_cols]
    )


def _compute_block_stats(
    stores: np.ndarray,
    prices: np.ndarray,
    products: np.ndarray,
    zone_by_store: np.ndarray,
    n_zones: int,
    is_placed: bool,
) -> dict[str, np.ndarray]:
    """Compute each store's mismatch count and reseeding ``weight`` within one block.

    For each zone, also count the store's products priced there and the reduction in their mismatches if it moved.
    If ``is_placed`` is false, stores are treated as unassigned and have no mismatches in their current zone.
    """
    zones = zone_by_store[stores].astype(np.intp)
    n_prices = len(products)
    price_counts = np.bincount(
        zones * n_prices + prices, minlength=(n_zones + 1) * n_prices
    ).reshape(-1, n_prices)
    # Rank by frequency, breaking ties by lower price. Only prices that occur in the zone score above zero.
    scores = price_counts * n_prices - np.arange(n_prices)
    max_scores = np.maximum.reduceat(
        scores, np.flatnonzero(np.diff(products, prepend=-1)), axis=1
    )[:, products]
    is_priced = max_scores > 0
    is_non_modal = scores < max_scores
    is_mismatch = is_non_modal[zones, prices] & is_placed
    mismatch_counts = np.bincount(prices[is_mismatch], minlength=n_prices)[prices]

    row_stats = {"n_off": is_mismatch, "weight": is_mismatch * mismatch_counts}
    for zone in range(n_zones):
        is_shared = is_priced[zone][prices]
        row_stats[f"n_shared_{zone}"] = is_shared
        row_stats[f"gain_{zone}"] = is_shared * (
            is_mismatch.astype(np.int8) - is_non_modal[zone][prices]
        )
    block_stores = np.flatnonzero(np.bincount(stores))
    sums = {
        name: np.bincount(stores, values)[block_stores].astype(np.int64)
        for name, values in row_stats.items()
    }
    return {
        "store": block_stores.astype(np.int32),
        "zone": zone_by_store[block_stores],
    } | sums


def _cluster_core_stores(core: pd.DataFrame, n_zones: int) -> pd.DataFrame:
    """Cluster by iterated local search: merge two zones, seed a new one, reoptimize, and accept the result unless worse."""
    stores, store_ids = pd.factorize(core[STORE_ID], sort=True)
    products = pd.factorize(core[EAN], sort=True)[0]
    prices = (
        pd.Series(pd.factorize(core[LIST_PRICE], sort=True)[0])
        .groupby(products)
        .rank("dense")
        .to_numpy(int)
        - 1
    )
    price_lists = [
        (products[stores == store], prices[stores == store])
        for store in range(len(store_ids))
    ]
    shape = (products.max() + 1, prices.max() + 1, n_zones)

    rng = np.random.default_rng(0)
    best_zones, max_matches = _run_local_search(
        np.arange(len(price_lists)) % n_zones, price_lists, shape
    )
    for _ in range(_N_PERTURBATIONS if len(price_lists) > n_zones > 1 else 0):
        reseed_zone, merge_target = rng.choice(n_zones, 2, replace=False)
        perturbed = np.where(best_zones == reseed_zone, merge_target, best_zones)
        seed_store = rng.integers(len(price_lists))
        perturbed[
            (perturbed == perturbed[seed_store])
            & (rng.random(len(price_lists)) < rng.choice([0, 0.5]))
        ] = reseed_zone
        perturbed[seed_store] = reseed_zone
        zones, n_matches = _run_local_search(perturbed, price_lists, shape)
        if n_matches >= max_matches:
            best_zones, max_matches = zones, n_matches
    return core[STORE_KEY].assign(zone=best_zones[stores]).drop_duplicates()


def _run_local_search(
    zones: np.ndarray, lists: list[tuple], shape: tuple
) -> tuple[np.ndarray, int]:
    """Reassign one store at a time while more prices match their zone's mode; return the zones and match count."""
    price_counts = np.zeros(shape, np.int16)
    for zone, (products, prices) in zip(zones, lists):
        price_counts[products, prices, zone] += 1
    moved = True
    while moved:
        moved = False
        for store, (products, prices) in enumerate(lists):
            price_counts[products, prices, zones[store]] -= 1
            # A price adds a match if and only if it is already among the zone's most frequent for the product.
            gains = (
                price_counts[products, prices] == price_counts[products].max(axis=1)
            ).sum(axis=0)
            if gains.max() > gains[zones[store]]:
                zones[store], moved = gains.argmax(), True
            price_counts[products, prices, zones[store]] += 1
    return zones, price_counts.max(axis=1).sum()
