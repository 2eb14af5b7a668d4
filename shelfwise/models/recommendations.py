"""Recommend products for an open basket using association rules.

A product's score is its support (its share of all baskets) plus a probability boost from each product
already in the basket. Products co-occur when they appear in the same basket, regardless of position.
Every pair that could form a rule is counted exactly. A rule needs several baskets, so a product's few longest
baskets can be skipped when generating candidate pairs and only probed for those candidates (a prefix filter).
This avoids self-joining oversized baskets; the cost of any other basket is quadratic in its length.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import EAN, POSITION
from shelfwise.operators.baskets import BASKET, to_item_sets
from shelfwise.operators.demand import count_baskets_per_product
from shelfwise.operators.shaping import stack
from shelfwise.plans.partitions import spread
from shelfwise.plans.ranking import top_n_per_group, numbered
from shelfwise.plans.scratch import Staged, stage_lookup_table, stage

# Minimum z-score of a pair's co-occurrence count against the count expected by chance.
_MIN_SIGNIFICANCE = 2.0

# Rules that add less than this to a product's probability are dropped as noise.
_MIN_BOOST = 0.01

# Pseudo-count of baskets without the consequent, which shrinks the boosts of rare antecedents.
_SMOOTHING = 5

# Upper bound on the rounding error of a boost.
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class Recommender:
    """The model returned by ``fit``, stored as tables ready to join.

    Attributes:
        popularity: Each product's basket count (``n_baskets``) and support (``share``).
        rules: The ``boost`` that an antecedent product (``shown``) adds to another product's probability.
    """

    popularity: DataFrame
    rules: DataFrame


def evaluate_recommendations(
    baskets: DataFrame, train_before: datetime, count: int = 5
) -> DataFrame:
    """Train on earlier baskets, hold out each later basket's last product, and flag whether it is recommended."""
    item_sets = to_item_sets(baskets, ["created_at"])
    is_training = F.col("created_at") < train_before
    test_baskets = item_sets.filter(~is_training & (F.size("eans") > 1)).selectExpr(
        BASKET,
        "element_at(eans, -1) AS hidden_ean",
        "slice(eans, 1, size(eans) - 1) AS eans",
    )
    predictions = recommend(test_baskets, fit(item_sets.filter(is_training)), count)
    hit = F.array_contains("recommended", F.col("hidden_ean"))
    return predictions.select(BASKET, "hidden_ean", "recommended", hit.alias("hit"))


def fit(training: DataFrame) -> Recommender:
    """Fit a recommender on baskets in the format returned by ``baskets.to_item_sets``."""
    counts, n_baskets = count_baskets_per_product(training)
    popularity = counts.for_join().select(
        EAN, "n_baskets", (F.col("n_baskets") / n_baskets).alias("share")
    )
    antecedent_counts = popularity.selectExpr(f"{EAN} AS shown", "n_baskets AS n_shown")
    pair_stats = (
        _count_cooccurrences(training, popularity)
        .join(antecedent_counts, "shown")
        .join(popularity, EAN)
    )

    expected_count = F.col("n_shown") * F.col("share")
    excess_count = F.col("n_together") - expected_count
    significant_pairs = pair_stats.filter(
        excess_count > _MIN_SIGNIFICANCE * F.sqrt(expected_count * (1 - F.col("share")))
    )
    # Use decimals so that scores do not depend on summation order.
    boost = ((excess_count - 1) / (F.col("n_shown") + _SMOOTHING)).cast("decimal(8,6)")
    rules = significant_pairs.select("shown", EAN, boost.alias("boost")).filter(
        F.col("boost") >= _MIN_BOOST
    )
    return Recommender(popularity, stage_lookup_table(rules))


def recommend(open_baskets: DataFrame, model: Recommender, count: int = 5) -> DataFrame:
    """Add ``recommended``, the top products not yet in each basket. Expects ``basket_id`` and distinct ``eans``."""
    baskets = stage(spread(open_baskets, BASKET), longest=F.max(F.size("eans")))
    antecedents = baskets.rows.select(BASKET, F.explode("eans").alias("shown"))
    exclusions = antecedents.selectExpr(BASKET, f"shown AS {EAN}", "true AS is_shown")
    scored = (
        stack(
            [
                antecedents.join(model.rules, "shown"),
                _popular_candidates(baskets, model, count),
                exclusions,
            ]
        )
        .groupBy(BASKET, EAN)
        .agg(F.sum("boost").alias("boost"), F.count("is_shown").alias("n_vetoes"))
        .filter("n_vetoes = 0")
        .join(model.popularity, EAN)
        .withColumn("score", F.expr("share + coalesce(boost, 0)"))
    )
    top_products = top_n_per_group(scored, [BASKET], [F.desc("score"), EAN], count)
    recommendations = top_products.groupBy(BASKET).agg(
        F.sort_array(F.collect_list(F.struct(POSITION, EAN)))[EAN].alias("recommended")
    )
    return baskets.rows.join(recommendations, BASKET, "left").withColumn(
        "recommended", F.coalesce("recommended", F.array())
    )


def _count_cooccurrences(training: DataFrame, popularity: DataFrame) -> DataFrame:
    """Count the baskets containing both products (``n_together``) for every pair that could form a rule."""
    items = stage(_explode_training_items(training, popularity))
    consequents = items.for_join().select(BASKET, EAN)
    antecedents = spread(
        items.rows.select(BASKET, F.col(EAN).alias("shown"), "is_outsize")
    )
    regular_pairs = (
        antecedents.filter("NOT is_outsize")
        .join(consequents, BASKET)
        .filter(F.col("shown") != F.col(EAN))
    )
    pair_counts = stage(regular_pairs.groupBy("shown", EAN).count()).rows
    oversized_items = stage_lookup_table(antecedents.filter("is_outsize"))
    oversized_pairs = pair_counts.join(oversized_items, "shown").join(
        consequents, [BASKET, EAN], "left_semi"
    )
    by_pair = pair_counts.union(oversized_pairs.select("shown", EAN, F.lit(1))).groupBy(
        "shown", EAN
    )
    return by_pair.agg(F.sum("count").alias("n_together")).filter("n_together > 1")


def _explode_training_items(training: DataFrame, popularity: DataFrame) -> DataFrame:
    """Explode baskets into items, keeping products in several baskets and flagging oversized baskets as ``is_outsize``.

    A product's oversized baskets are too few to form a rule on their own. Each is longer than the combined length of
    the baskets required to generate the product's candidate pairs, so probing it for those is cheaper than scanning it.
    """
    items = training.select(
        BASKET, F.size("eans").alias("length"), F.explode("eans").alias(EAN)
    )
    ranked = numbered(
        items.join(popularity, EAN).filter("n_baskets > 1"),
        [EAN],
        [F.desc("length"), BASKET],
    )
    is_skippable = F.col(POSITION) <= 1 + (_MIN_BOOST - _ROUNDING_TOLERANCE) * (
        F.col("n_baskets") + _SMOOTHING
    )
    prefix_sizes = stage_lookup_table(
        ranked.filter(~is_skippable).groupBy(EAN).agg(F.sum("length").alias("n_met"))
    )
    return ranked.join(prefix_sizes, EAN).select(
        BASKET, EAN, (F.col("length") > F.col("n_met")).alias("is_outsize")
    )


def _popular_candidates(baskets: Staged, model: Recommender, count: int) -> DataFrame:
    """Return the (basket size + ``count``) most popular products per basket; no others can qualify without a rule."""
    ranked = top_n_per_group(
        model.popularity,
        [],
        [F.desc("n_baskets"), EAN],
        count + (baskets.figures["longest"] or 0),
    )
    positions = baskets.rows.select(
        BASKET, F.explode(F.sequence(F.lit(1), F.size("eans") + count)).alias(POSITION)
    )
    return positions.join(
        stage_lookup_table(ranked.select(POSITION, EAN)), POSITION
    ).select(BASKET, EAN)
