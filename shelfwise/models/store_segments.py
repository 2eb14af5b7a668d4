"""Segments of stores by breadth of range, price level and use of promotions, found by k-means.

One run of k-means often ends in a poor local optimum, and many distributed runs are costly. So the
restarts work on counts in a grid of fixed size, and the best centres are then refined on all stores.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import EAN, LIST_PRICE, LISTING_KEY, PROMO_1, PROMO_2, STORE_KEY
from shelfwise.operators.shaping import where_not_null
from shelfwise.plans.scratch import stage_lookup_table, stage

FEATURES = ["log_products", "relative_price", "promo_share"]

# Cells are a fifth of a standard deviation wide near the mean and widen outwards: 41 per feature.
_CELL_WIDTH = 0.2
_CELLS_PER_SIDE = 20

_RESTARTS = 24
_MAX_ITERATIONS = 100

# Refining ends when a sweep over all stores would lower the squared distances by less than this share.
_MIN_GAIN = 0.001

# A spread below this is rounding noise in a constant feature.
_EPSILON = 1e-12


def store_features(prices: DataFrame) -> DataFrame:
    """Per store with a price: the log of its range, its prices against other stores', and its share of promotions."""
    listings = where_not_null(prices, *LISTING_KEY).groupBy(*LISTING_KEY)
    summarised = listings.agg(
        F.log(F.min(F.when(F.col(LIST_PRICE) > 0, F.col(LIST_PRICE)))).alias(
            "log_price"
        ),
        (F.count_if(F.greatest(PROMO_1, PROMO_2) > 0) > 0).alias("promoted"),
    )
    priced = stage(where_not_null(summarised, "log_price")).rows
    usual = stage_lookup_table(
        priced.groupBy(EAN).agg(F.avg("log_price").alias("usual"))
    )
    return (
        priced.join(usual, EAN)
        .groupBy(*STORE_KEY)
        .agg(
            F.log(F.count("*")).alias("log_products"),
            F.exp(F.avg(F.col("log_price") - F.col("usual"))).alias("relative_price"),
            F.avg(F.col("promoted").cast("int")).alias("promo_share"),
        )
    )


def segment_stores(prices: DataFrame, n_segments: int = 4) -> DataFrame:
    """``store_features`` and each store's ``segment``, numbered from the narrowest range to the broadest."""
    moments = {
        f"{kind.__name__}_{name}": kind(name)
        for name in FEATURES
        for kind in (F.avg, F.stddev_pop)
    }
    stores = stage(store_features(prices), **moments)
    if not stores.n_rows:
        return stores.rows.withColumn("segment", F.lit(0))

    def standardised(name: str) -> Column:
        mean = stores.figures[f"avg_{name}"]
        deviation = stores.figures[f"stddev_pop_{name}"]
        return (F.col(name) - mean) / deviation if deviation > _EPSILON else F.lit(0.0)

    axes = [f"z_{name}" for name in FEATURES]
    points = stores.rows.withColumns(dict(zip(axes, map(standardised, FEATURES))))
    grid = [
        F.expr(
            f"greatest(-{_CELLS_PER_SIDE}, least({_CELLS_PER_SIDE}, rint(asinh({axis}) / {_CELL_WIDTH})))"
        )
        for axis in axes
    ]
    centres = _fit_weighted_kmeans(
        *_summarise_clusters(points, grid, axes)[:2], n_segments
    )
    for _ in range(_MAX_ITERATIONS):
        means, weights, scatter = _summarise_clusters(
            points, [_nearest_segment(axes, centres)], axes
        )
        gain = weights @ _squared_distances(means, centres).min(axis=1)
        centres = means
        if gain <= _MIN_GAIN * scatter:
            break
    return points.withColumn("segment", _nearest_segment(axes, centres)).drop(*axes)


def _summarise_clusters(
    points: DataFrame, groups: list[Column], axes: list[str]
) -> tuple[np.ndarray, np.ndarray, float]:
    """The groups' means, in ascending order, their sizes, and the squared distances to those means."""
    scatter = sum(F.var_pop(axis) for axis in axes) * F.count("*")
    summary = points.groupBy(*groups).agg(
        F.array(*map(F.avg, axes), F.count("*"), scatter).alias("figures")
    )
    table = np.array(
        sorted(row["figures"] for row in summary.select("figures").collect())
    )
    return table[:, :-2], table[:, -2], table[:, -1].sum()


def _nearest_segment(axes: list[str], centres: np.ndarray) -> Column:
    options = [
        "named_struct('distance', {}, 'segment', {})".format(
            " + ".join(
                f"pow({axis} - ({value!r}D), 2)" for axis, value in zip(axes, centre)
            ),
            number,
        )
        for number, centre in enumerate(centres.tolist())
    ]
    return F.expr(f"array_min(array({', '.join(options)})).segment")


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _fit_weighted_kmeans(
    cells: np.ndarray, weights: np.ndarray, n_centres: int
) -> np.ndarray:
    """Weighted k-means on the grid cells, from several k-means++ seedings."""
    if len(cells) <= n_centres:
        return cells
    generator = np.random.default_rng(0)
    results = []
    for _ in range(_RESTARTS):
        centres = cells[[generator.choice(len(cells), p=weights / weights.sum())]]
        while len(centres) < n_centres:
            chances = weights * _squared_distances(cells, centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    cells[generator.choice(len(cells), p=chances / chances.sum())],
                ]
            )
        for _ in range(_MAX_ITERATIONS):
            shares = (
                np.eye(n_centres)[_squared_distances(cells, centres).argmin(axis=1)].T
                * weights
            )
            totals = shares.sum(axis=1, keepdims=True)
            centres, before = (
                np.where(totals > 0, shares @ cells / np.maximum(totals, 1), centres),
                centres,
            )
            if np.array_equal(centres, before):
                break
        results.append(centres)
    return min(
        results,
        key=lambda centres: weights @ _squared_distances(cells, centres).min(axis=1),
    )
