"""Infer product categories from descriptions without a predefined taxonomy.

Retailers usually write the product type followed by the brand: *leche entera* / *Peldilén* 1 L. Prefixes
that often precede a brand are therefore treated as category names. Learned names are matched anywhere
in a description, which also covers descriptions that have a different prefix or omit the brand.
An abbreviation is merged into its full name when the same barcodes appear under both.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import DESCRIPTION, EAN
from shelfwise.functions.text import words
from shelfwise.models.brands import normalized_brand
from shelfwise.operators.shaping import where_not_null
from shelfwise.plans.partitions import spread
from shelfwise.plans.ranking import most_frequent
from shelfwise.plans.scratch import stage_lookup_table, stage

CATEGORY = "category"

# Pseudocount of occurrences not followed by a brand. Prevents overconfidence in a prefix seen only once.
_SMOOTHING = 4

# Down-weight names that do not start the description: "dulce de leche" is not a type of "leche".
_LATE_WEIGHT = 0.5

# Treat a name as an alias of another if at least this share of its products prefer the other name.
_ALIAS_SHARE = 0.25


def categorize(prices: DataFrame) -> DataFrame:
    """Return each barcode's ``category`` and ``category_size``. Both are null if its descriptions have no words."""
    descriptions = (
        where_not_null(prices, EAN)
        .groupBy(EAN, DESCRIPTION)
        .agg(F.max(normalized_brand()).alias("brand"))
    )
    tokenized = stage(
        spread(descriptions)
        .select(
            EAN,
            words(F.col(DESCRIPTION)).alias("words"),
            words(F.col("brand")).alias("brand_words"),
        )
        .withColumn("spelling", F.monotonically_increasing_id())
    ).rows

    name_scores = stage(
        _score_candidate_names(_extract_candidate_names(_remove_brands(tokenized)))
    ).rows
    preferred_names = stage(
        name_scores.groupBy(EAN).agg(
            most_frequent(F.col("name"), F.col("support")).alias("preferred")
        )
    ).rows
    with_full_names = preferred_names.join(
        stage_lookup_table(_find_aliases(name_scores, preferred_names)),
        "preferred",
        "left",
    )
    categories = with_full_names.select(
        EAN, F.coalesce("full_name", "preferred").alias(CATEGORY)
    )

    category_sizes = stage_lookup_table(
        categories.groupBy(CATEGORY).agg(F.count("*").alias("category_size"))
    )
    return (
        tokenized.select(EAN)
        .distinct()
        .join(categories.join(category_sizes, CATEGORY), EAN, "left")
    )


def _remove_brands(descriptions: DataFrame) -> DataFrame:
    """Remove brand tokens from each description's ``words`` and record the first one's index as ``brand_at``."""
    tokens = descriptions.select(
        EAN, "spelling", "brand_words", F.posexplode("words").alias("place", "word")
    )
    brand_share = F.avg(F.array_contains("brand_words", F.col("word")).cast("int"))
    brand_words = (
        tokens.groupBy("word")
        .agg((brand_share >= 0.5).alias("is_brand"))
        .filter("is_brand")
    )

    flagged_tokens = tokens.join(stage_lookup_table(brand_words), "word", "left")
    without_brands = flagged_tokens.groupBy(EAN, "spelling").agg(
        F.sort_array(
            F.collect_list(F.when(F.isnull("is_brand"), F.struct("place", "word")))
        )["word"].alias("words"),
        F.min(F.when(F.col("is_brand"), F.col("place"))).alias("brand_at"),
    )
    return stage(without_brands.filter(F.size("words") > 0)).rows


def _extract_candidate_names(descriptions: DataFrame) -> DataFrame:
    """Extract each description's candidate names. ``ends`` flags a name that is the full prefix before the brand.

    Candidates are the first word and every n-gram that could be the prefix of any description. An n-gram
    is extracted only if a known prefix has the same first word and length.
    """
    prefixes = descriptions.filter("brand_at > 0").select(
        F.col("words")[0].alias("word"), F.col("brand_at").alias("length")
    )
    tokens = descriptions.select(
        "spelling", F.posexplode("words").alias("place", "word")
    )
    span = F.struct("place", "length")
    spans = (
        tokens.join(stage_lookup_table(prefixes.distinct()), "word")
        .groupBy("spelling")
        .agg(F.collect_list(span))
    )
    first_word_span = F.array(
        F.struct(F.lit(0).alias("place"), F.lit(1).alias("length"))
    )
    with_spans = descriptions.join(spans.toDF("spelling", "runs"), "spelling", "left")
    candidates = with_spans.select(
        "*",
        F.inline(F.array_union(F.coalesce("runs", first_word_span), first_word_span)),
    )
    name = F.array_join(F.slice("words", F.col("place") + 1, F.col("length")), " ")
    is_full_prefix = (F.col("place") == 0) & F.col("length").eqNullSafe(
        F.col("brand_at")
    )
    return stage(
        candidates.select(
            EAN,
            "spelling",
            "place",
            "length",
            name.alias("name"),
            is_full_prefix.alias("ends"),
        )
    ).rows


def _score_candidate_names(candidates: DataFrame) -> DataFrame:
    """Select each description's best name and sum ``support`` per barcode, weighted by feed-wide prefix counts."""
    prefixes = candidates.filter("place = 0")
    prefix_counts = prefixes.groupBy("name").agg(
        F.count_if("ends").alias("n_ends"), F.count("*").alias("n")
    )
    with_counts = candidates.join(
        stage_lookup_table(prefix_counts.filter("n_ends > 0")), "name", "left"
    ).fillna(0, ["n_ends", "n"])
    weight = F.when(F.col("place") == 0, 1).otherwise(_LATE_WEIGHT)
    likelihood = weight * F.col("n_ends") / (F.col("n") + _SMOOTHING)
    sort_key = F.struct(likelihood, -F.col("place"), -F.col("length"), "name", "n_ends")
    best_candidates = with_counts.groupBy(EAN, "spelling").agg(
        F.max(sort_key).alias("best")
    )
    return best_candidates.groupBy(EAN, "best.name").agg(
        F.sum(F.col("best.n_ends") + 1).alias("support")
    )


def _find_aliases(name_scores: DataFrame, preferred_names: DataFrame) -> DataFrame:
    """Return a ``(preferred, full_name)`` alias mapping for names whose products often prefer another name."""
    pair_counts = (
        name_scores.join(preferred_names, EAN)
        .groupBy("name", "preferred")
        .agg(F.count("*").alias("n"))
    )
    prefers_other = F.col("preferred") != F.col("name")
    alias_candidates = pair_counts.groupBy("name").agg(
        most_frequent(F.when(prefers_other, F.col("preferred")), F.col("n")).alias(
            "full_name"
        ),
        (F.max(F.when(prefers_other, F.col("n"))) / F.sum("n")).alias("share"),
    )
    return alias_candidates.filter(F.col("share") >= _ALIAS_SHARE).select(
        F.col("name").alias("preferred"), "full_name"
    )
