"""Run a search log as one batch, without cross joining queries and descriptions.

``searches`` has the columns ``search_id``, ``texto`` and ``limite``. Queries are deduplicated, and each
is compared only with the descriptions that contain its rarest n-gram or word. A wildcard-only query
requires just a minimum description length, and is evaluated against aggregates per length bucket.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.columns import DESCRIPTION, EAN, POSITION, RETAILER_ID
from shelfwise.functions.text import contains_phrase, fold, wildcard_pattern, words
from shelfwise.operators.search import DEFAULT_LIMIT, distinct_products
from shelfwise.operators.shaping import stack, where_not_null
from shelfwise.plans.blocking import candidates_by_rarest_key
from shelfwise.plans.partitions import spread
from shelfwise.plans.ranking import Order, top_n_per_group
from shelfwise.plans.reporting import report_findings
from shelfwise.plans.scratch import Staged, stage_lookup_table, stage

SEARCH_TEXT = "search_text"

# Sizes, in bytes, of the n-grams used as blocking keys. A query uses the largest size that fits
# between its wildcards.
_FRAGMENT_SIZES = [8, 4, 2, 1]

# Queries with a larger limit are ranked separately, so that the other queries' matches are pruned before the shuffle.
_MAX_TYPICAL_LIMIT = 200


def with_search_text(searches: DataFrame) -> DataFrame:
    """Add ``search_text``, the trimmed and lowercased query, and drop searches where it is null or empty."""
    return searches.withColumn(SEARCH_TEXT, fold(F.col("texto"))).filter(
        F.col(SEARCH_TEXT) != ""
    )


def run_phrase_searches(searches: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the ``search.search_products`` results for every search. A negative limit is reported and yields no rows."""
    report_findings(
        "Search with a negative limit",
        searches.filter("limite < 0").select("search_id", "limite"),
    )
    valid_searches = with_search_text(_filter_positive_limits(searches))
    queries = _stage_phrases(valid_searches)
    catalog = _stage_lowercase_catalog(prices)
    order = [DESCRIPTION, EAN]
    matches = _phrase_matches(queries, catalog).select("probe", "most", *order)
    if queries.figures["min_lengths"]:
        top_per_bucket = top_n_per_group(
            _with_length_bucket(catalog, queries),
            ["reached"],
            order,
            queries.figures["wildcard_most"],
        )
        matches = matches.unionByName(
            _join_wildcard_texts(top_per_bucket, queries).select(matches.columns)
        )
    return _rank_and_limit_matches(
        valid_searches, queries, matches, order, columns=[EAN, DESCRIPTION]
    )


def hit_counts(searches: DataFrame, prices: DataFrame) -> DataFrame:
    """Count the searches, matching description variants and matching barcodes for each distinct query."""
    queries = _stage_phrases(with_search_text(searches))
    catalog = _stage_lowercase_catalog(prices)
    per_product = (
        _phrase_matches(queries, catalog)
        .groupBy("probe", EAN)
        .agg(F.count("*").alias("n_hits"))
    )
    counts = per_product.select("probe", "n_hits", F.lit(1).alias("n_products"))
    if queries.figures["min_lengths"]:
        # A barcode matches every wildcard-only query that its longest description satisfies.
        bucketed = _with_length_bucket(catalog, queries)
        max_buckets = bucketed.groupBy(EAN).agg(F.max("reached").alias("reached"))
        metric_sources = {"n_hits": bucketed, "n_products": max_buckets}
        bucket_counts = stack(
            df.groupBy("reached").agg(F.count("*").alias(name))
            for name, df in metric_sources.items()
        )
        counts = counts.unionByName(
            _join_wildcard_texts(bucket_counts, queries).select(counts.columns)
        )
    hits = counts.groupBy("probe").agg(
        F.sum("n_hits").alias("n_hits"), F.sum("n_products").alias("n_products")
    )
    return (
        queries.rows.join(hits, "probe", "left")
        .select(SEARCH_TEXT, "n_searches", "n_hits", "n_products")
        .fillna(0)
    )


def run_keyword_searches(searches: DataFrame, prices: DataFrame) -> DataFrame:
    """Match every search on whole words, ignoring order and accents, and rank products by descending retailer count.

    A product matches if a single one of its descriptions contains all the words.
    """
    normalized_query = F.array_join(
        F.sort_array(F.array_distinct(words(F.col("texto")))), " "
    )
    normalized_searches = stage(
        _filter_positive_limits(searches).select(
            "search_id", "limite", normalized_query.alias(SEARCH_TEXT)
        )
    ).rows
    valid_searches = normalized_searches.filter(F.col(SEARCH_TEXT) != "")
    queries = stage(
        _distinct_texts(valid_searches).withColumn("needed", F.split(SEARCH_TEXT, " ")),
        **_max_limits(),
    )
    catalog = _stage_catalog(prices, words=F.array_distinct(words(F.col(DESCRIPTION))))

    query_tokens = queries.rows.select("probe", F.explode("needed").alias("key"))
    postings = catalog.rows.withColumn("key", F.explode("words"))
    candidates = candidates_by_rarest_key(query_tokens, catalog, postings).join(
        queries.for_join(), "probe"
    )
    matched_products = (
        candidates.filter(F.size(F.array_except("needed", "words")) == 0)
        .select("probe", "most", EAN)
        .distinct()
    )
    retailer_counts = (
        where_not_null(prices, EAN)
        .groupBy(EAN)
        .agg(F.count_distinct(RETAILER_ID).alias("n_retailers"))
    )
    matches = matched_products.join(stage_lookup_table(retailer_counts), EAN)
    return _rank_and_limit_matches(
        valid_searches,
        queries,
        matches,
        order=[F.desc("n_retailers"), EAN],
        columns=[EAN, "n_retailers"],
    )


def _filter_positive_limits(searches: DataFrame) -> DataFrame:
    return searches.withColumn(
        "limite", F.coalesce("limite", F.lit(DEFAULT_LIMIT))
    ).filter("limite > 0")


def _distinct_texts(searches: DataFrame) -> DataFrame:
    """Deduplicate queries, giving each a compact ID, ``probe``, and its maximum requested limit, ``most``."""
    return searches.groupBy(SEARCH_TEXT).agg(
        F.min("search_id").alias("probe"),
        F.max("limite").alias("most"),
        F.count("*").alias("n_searches"),
    )


def _stage_catalog(prices: DataFrame, **derived_cols: Column) -> Staged:
    """Stage the distinct products with the surrogate key ``entry``, to avoid shuffling a description per n-gram."""
    products = spread(where_not_null(distinct_products(prices), DESCRIPTION))
    return stage(
        products.withColumns(derived_cols).withColumn(
            "entry", F.monotonically_increasing_id()
        )
    )


def _stage_lowercase_catalog(prices: DataFrame) -> Staged:
    return _stage_catalog(prices, lowered=F.lower(DESCRIPTION).cast("binary"))


def _max_limits() -> dict[str, Column]:
    """Build aggregates over distinct queries: the maximum limit overall and the maximum typical limit."""
    return {
        "most": F.max("most"),
        "usual_most": F.max(F.when(F.col("most") <= _MAX_TYPICAL_LIMIT, F.col("most"))),
    }


def _stage_phrases(searches: DataFrame) -> Staged:
    """Stage the distinct queries, each with its n-gram ``size`` or, if it is wildcard-only, a ``min_length``."""
    phrase = F.col(SEARCH_TEXT)
    literal_parts = F.split(phrase, "[%_]").cast("array<binary>")
    max_part_length = F.array_max(F.transform(literal_parts, F.length))
    ngram_size = F.array_max(
        F.filter(F.lit(_FRAGMENT_SIZES), lambda size: size <= max_part_length)
    )
    min_length = F.when(max_part_length == 0, F.length(F.replace(phrase, F.lit("%"))))
    derived_cols = {
        "pieces": literal_parts,
        "size": ngram_size,
        "pattern": wildcard_pattern(phrase),
        "min_length": min_length,
    }
    return stage(
        _distinct_texts(searches).withColumns(derived_cols),
        sizes=F.collect_set("size"),
        min_lengths=F.sort_array(F.collect_set("min_length")),
        wildcard_most=F.max(F.when(F.isnotnull("min_length"), F.col("most"))),
        **_max_limits(),
    )


def _with_length_bucket(catalog: Staged, queries: Staged) -> DataFrame:
    """Add the length bucket ``reached``: how many of the queries' minimum lengths the description satisfies."""
    with_length = catalog.rows.withColumn(
        "length", F.length(F.col("lowered").cast("string"))
    )
    satisfied_lengths = F.filter(
        F.lit(queries.figures["min_lengths"]),
        lambda min_length: min_length <= F.col("length"),
    )
    return with_length.select(
        EAN, DESCRIPTION, F.size(satisfied_lengths).alias("reached")
    )


def _join_wildcard_texts(summaries: DataFrame, queries: Staged) -> DataFrame:
    """Join each row to every wildcard-only query whose minimum length its ``reached`` bucket satisfies."""
    min_length = F.explode(
        F.slice(F.lit(queries.figures["min_lengths"]), 1, F.col("reached"))
    )
    return summaries.withColumn("min_length", min_length).join(
        queries.for_join(), "min_length"
    )


def _phrase_matches(queries: Staged, catalog: Staged) -> DataFrame:
    """Return one row per query and product whose description contains it, excluding wildcard-only queries."""
    postings = _with_fragments(catalog.rows, queries.figures["sizes"])
    candidates = candidates_by_rarest_key(
        _required_fragments(queries.rows), catalog, postings
    ).join(queries.for_join(), "probe")
    # Check only the n-gram's first occurrence in each description to avoid duplicate matches.
    is_first_occurrence = F.expr(
        "start = 1 OR NOT contains(substr(lowered, 1, start + size - 2), substr(lowered, start, size))"
    )
    lowercase_description = F.col("lowered").cast("string")
    return candidates.filter(
        is_first_occurrence
        & contains_phrase(lowercase_description, F.col(SEARCH_TEXT), F.col("pattern"))
    )


def _required_fragments(queries: DataFrame) -> DataFrame:
    literal_parts = queries.select(
        "probe", "size", F.explode("pieces").alias("piece")
    ).filter("length(piece) >= size")
    with_offsets = literal_parts.withColumn(
        "start", F.expr("explode(sequence(1, length(piece) - size + 1))")
    )
    return with_offsets.selectExpr(
        "probe", "xxhash64(size, substr(piece, start, size)) AS key"
    )


def _with_fragments(catalog: DataFrame, sizes: Iterable[int]) -> DataFrame:
    """Explode each product into one row per n-gram of the given sizes, with its ``start`` offset and hash ``key``."""
    key_exprs = [f"xxhash64({size}, substr(lowered, start, {size}))" for size in sizes]
    with_offsets = catalog.withColumn(
        "start", F.expr("explode(sequence(1, greatest(length(lowered), 1)))")
    )
    return with_offsets.withColumn(
        "key", F.explode(F.array(*map(F.expr, key_exprs)).cast("array<bigint>"))
    )


def _rank_and_limit_matches(
    searches: DataFrame,
    queries: Staged,
    matches: DataFrame,
    order: Order,
    columns: list[str],
) -> DataFrame:
    """Rank matches once per distinct query, then apply each search's own limit."""
    max_typical_limit = queries.figures["usual_most"] or 0
    max_limit = queries.figures["most"] or 0
    is_typical = F.col("most") <= max_typical_limit
    tiers = (
        [(is_typical, max_typical_limit), (~is_typical, max_limit)]
        if max_limit > max_typical_limit
        else [(is_typical, max_limit)]
    )
    ranked = stack(
        top_n_per_group(
            matches.filter(condition).select("probe", *columns), ["probe"], order, limit
        )
        for condition, limit in tiers
    )
    top_matches = ranked.join(queries.for_join(), "probe").filter(
        F.col(POSITION) <= F.col("most")
    )

    # Join on the position's digit count too, so one search with a large limit doesn't inflate fan-out for the others.
    results = top_matches.select(
        SEARCH_TEXT, _n_digits(POSITION).alias("digits"), POSITION, *columns
    )
    exploded_searches = searches.withColumn(
        "digits", F.explode(F.sequence(F.lit(1), _n_digits("limite")))
    )
    search_results = exploded_searches.join(
        stage_lookup_table(results), [SEARCH_TEXT, "digits"]
    ).filter(F.col(POSITION) <= F.col("limite"))
    return search_results.select("search_id", POSITION, *columns)


def _n_digits(col_name: str) -> Column:
    return F.length(F.col(col_name).cast("string"))
