"""Estimate comparable price levels for stores with different assortments.

The model is log price = store effect + product effect, fitted by least squares. Given the store
effects, a product's effect is just a mean, which leaves one linear system in the store effects. It is solved
by the conjugate gradient method, with every vector held as a DataFrame. The cells (store-product pairs) are
packed once into blocks partitioned by product. Each iteration shuffles one value per store to each block
containing that store, and one partial sum back, so cells are never reshuffled and no vector is broadcast.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import EAN, LIST_PRICE, STORE_KEY
from shelfwise.operators.offers import store_prices
from shelfwise.plans.components import connected_components
from shelfwise.plans.partitions import spread, rows_per_task
from shelfwise.plans.scratch import Staged, stage_lookup_table, stage

# The error of any effect is bounded by the summed residuals times the path length between two stores.
_RESIDUAL_TOLERANCE = 1e-5

# Floating-point precision limit, relative to the initial residuals.
_RELATIVE_PRECISION = 1e-12

# Approximate number of packed cells that take the same space as one row.
_CELLS_PER_ROW = 8


@dataclass(frozen=True)
class _Blocks:
    """Cells partitioned into blocks. ``packed`` has one row per block, and ``routes`` maps each store to its blocks."""

    packed: DataFrame
    n_blocks: int
    routes: DataFrame
    n_stores: int

    def pulls(self, vector: DataFrame) -> DataFrame:
        """Average ``scaled`` over each product's stores, then sum those means per block and ``store``."""
        by_store = spread(vector, "store", n_rows=self.n_stores).hint("shuffle_hash")
        by_block = self.routes.join(by_store, "store").repartitionById(
            self.n_blocks, "block"
        )
        cogrouped = (
            self.packed.drop("stores")
            .groupBy("block")
            .cogroup(by_block.groupBy("block"))
        )
        return cogrouped.applyInArrow(_block_matvec, "store bigint, pull double")


def store_price_levels(prices: DataFrame, max_steps: int = 2000) -> DataFrame:
    """Return ``n_products`` and ``price_level`` per store, where 1.05 means 5% more expensive than comparable stores.

    Stores linked by shared products form a connected component, whose levels have a geometric mean of 1.
    Raises if the fit has not converged after ``max_steps`` iterations; well-connected feeds need about ten.
    """
    listings = stage(
        store_prices(prices).withColumn("log_price", F.log(LIST_PRICE)).drop(LIST_PRICE)
    ).rows
    store_counts = listings.groupBy(*STORE_KEY).agg(F.count("*").alias("n_products"))
    stores = stage(store_counts.withColumn("store", F.monotonically_increasing_id()))
    indexed_listings = listings.join(stores.for_join(), STORE_KEY)

    products = stage(_shared_products(indexed_listings))
    shared_listings = indexed_listings.join(products.for_join(), EAN)
    cells = stage(
        shared_listings.selectExpr(
            "store", "product", "hub", "log_price - mean AS excess"
        )
    ).rows

    components = connected_components(cells.selectExpr("store AS a", "hub AS b")).toDF(
        "store", "group"
    )
    effects = stage(
        _solve_conjugate_gradient(cells.drop("hub"), max_steps).join(
            components.hint("merge"), "store"
        )
    ).rows
    component_means = stage_lookup_table(
        effects.groupBy("group").agg(F.avg("effect").alias("centre"))
    )
    levels = effects.join(component_means, "group").selectExpr(
        "store", "exp(effect - centre) AS price_level"
    )
    return (
        stores.rows.join(levels.hint("merge"), "store", "left")
        .drop("store")
        .fillna(1.0, "price_level")
    )


def _shared_products(listings: DataFrame) -> DataFrame:
    """Return products sold by multiple stores. Single-store products are fitted exactly and can be dropped.

    Each product links its stores through a ``hub`` store. Choosing the store with the largest assortment
    makes most products share the same few hubs, which keeps the number of distinct edges small.
    """
    products = listings.groupBy(EAN).agg(
        F.count("*").alias("n_stores"),
        F.avg("log_price").alias("mean"),
        F.max_by("store", "n_products").alias("hub"),
    )
    return products.filter("n_stores > 1").withColumn(
        "product", F.monotonically_increasing_id()
    )


def _solve_conjugate_gradient(cells: DataFrame, max_steps: int) -> DataFrame:
    """Solve for the store effects by conjugate gradient, preconditioned by each store's cell count.

    Uses the variant of Chronopoulos and Gear (1989), which needs both inner products at the same point,
    so they are computed while the iteration's vectors are staged.
    """
    state = cells.groupBy("store").agg(
        F.count("*").alias("n_cells"), F.sum("excess").alias("residual")
    )
    state = state.withColumns(
        {name: F.lit(0.0) for name in ("effect", "direction", "direction_image")}
    )
    current = stage(
        state, error=F.sum(F.abs("residual")), n_cells=F.zeroifnull(F.sum("n_cells"))
    )
    tolerance = max(
        _RESIDUAL_TOLERANCE, (current.figures["error"] or 0) * _RELATIVE_PRECISION
    )
    state = current.rows
    step_length = 1.0
    residual_norm_sq = float("inf")

    with _cache_blocks(cells, current.figures["n_cells"], current.n_rows) as blocks:
        for _ in range(max_steps):
            previous, current = current, _with_matvec_product(state, blocks)
            previous.release()
            if (current.figures["error"] or 0) <= tolerance:
                return current.rows.select("store", "effect")
            beta, residual_norm_sq = (
                current.figures["energy"] / residual_norm_sq,
                current.figures["energy"],
            )
            step_length = residual_norm_sq / (
                current.figures["curvature"] - beta * residual_norm_sq / step_length
            )
            state = _apply_cg_step(current.rows, beta, step_length)
    raise RuntimeError(f"The store effects did not converge in {max_steps} steps.")


def _apply_cg_step(state: DataFrame, beta: float, length: float) -> DataFrame:
    """Update the search direction, weighting the previous one by ``beta``, and take a step of size ``length``."""
    direction = F.col("residual") / F.col("n_cells") + beta * F.col("direction")
    direction_matvec = F.col("image") + beta * F.col("direction_image")
    return state.select(
        "store",
        "n_cells",
        (F.col("residual") - length * direction_matvec).alias("residual"),
        (F.col("effect") + length * direction).alias("effect"),
        direction.alias("direction"),
        direction_matvec.alias("direction_image"),
    )


def _with_matvec_product(state: DataFrame, blocks: _Blocks) -> Staged:
    """Add ``image``, the product of the system matrix and the preconditioned residual, and stage the result.

    Only the preconditioned residual is sent to the blocks. The other vectors share the shuffle of the partial sums.
    """
    scaled_residual = F.col("residual") / F.col("n_cells")
    partial_sums = blocks.pulls(state.select("store", scaled_residual.alias("scaled")))
    combined = partial_sums.unionByName(state, allowMissingColumns=True)
    aggregated = combined.groupBy("store").agg(
        *[F.sum(name).alias(name) for name in combined.columns if name != "store"]
    )
    # The product is n_cells * scaled_residual - pull, whose first term simplifies to the residual.
    return stage(
        aggregated.withColumn("image", F.col("residual") - F.col("pull")).drop("pull"),
        error=F.sum(F.abs("residual")),
        energy=F.sum(scaled_residual * F.col("residual")),
        curvature=F.sum(scaled_residual * F.col("image")),
    )


@contextmanager
def _cache_blocks(cells: DataFrame, n_cells: int, n_stores: int) -> Iterator[_Blocks]:
    """Cache the cells in blocks of bounded size. Each product is in a single block, with at most one cell per store."""
    spark = cells.sparkSession
    n_blocks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_cells / _CELLS_PER_ROW / rows_per_task(spark)),
    )
    bucketed = cells.select(
        F.pmod(F.hash("product"), n_blocks).alias("block"), "store", "product"
    )
    grouped = bucketed.repartitionById(n_blocks, "block").groupBy("block")
    packed = grouped.applyInArrow(
        _pack_block, "block int, stores array<bigint>, slots binary, sizes binary"
    )
    # Cached partitions lost with an executor can be recomputed from the staged rows.
    with _cache_eagerly(
        packed.repartitionById(n_blocks, "block").sortWithinPartitions("block")
    ) as by_block:
        routes = stage(
            by_block.select("block", F.explode("stores").alias("store"))
        ).rows
        with _cache_eagerly(spread(routes, "store", n_rows=n_stores)) as by_store:
            yield _Blocks(by_block, n_blocks, by_store, n_stores)


@contextmanager
def _cache_eagerly(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` eagerly, since Spark only reuses their partitioning once the cache is materialized."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def _pack_block(cells: pa.Table) -> pa.Table:
    """Pack a block into one row: sorted ``stores``, cells per product (``sizes``) and store index per cell (``slots``)."""
    by_product = cells.sort_by("product")
    stores, store_indices = np.unique(
        by_product["store"].to_numpy(), return_inverse=True
    )
    _, sizes = np.unique(by_product["product"].to_numpy(), return_counts=True)
    packed = {
        "slots": [store_indices.astype(np.int32).tobytes()],
        "sizes": [sizes.astype(np.int32).tobytes()],
    }
    return pa.table({"block": cells["block"][:1], "stores": [stores]} | packed)


def _block_matvec(block: pa.Table, vector: pa.Table) -> pa.Table:
    store_indices, sizes = (
        np.frombuffer(block[name][0].as_py(), np.int32) for name in ("slots", "sizes")
    )
    by_store = vector.sort_by("store")
    product_means = (
        np.add.reduceat(
            by_store["scaled"].to_numpy()[store_indices], np.cumsum(sizes) - sizes
        )
        / sizes
    )
    return pa.table(
        {
            "store": by_store["store"],
            "pull": np.bincount(store_indices, np.repeat(product_means, sizes)),
        }
    )
