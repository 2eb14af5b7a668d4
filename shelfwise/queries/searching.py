"""Product search for a single phrase or in batch over the search log."""

from pyspark.sql import DataFrame, SparkSession

from shelfwise.operators import search, search_log, spelling
from shelfwise.queries import defaults
from shelfwise.sources.tables import TableReader


def search_products(
    spark: SparkSession,
    data_dir: str,
    text: str | None = defaults.DEFAULT_SEARCH_TEXT,
    limit: int = search.DEFAULT_LIMIT,
) -> DataFrame:
    """Find products whose description contains the search text."""
    return search.search_products(TableReader(spark, data_dir).prices(), text, limit)


def search_with_best_price(
    spark: SparkSession, data_dir: str, text: str | None = defaults.DEFAULT_SEARCH_TEXT
) -> DataFrame:
    """Return each matching product with its lowest price and the chain that offers it."""
    tables = TableReader(spark, data_dir)
    return search.search_with_best_price(tables.prices(), tables.retailers(), text)


def batch_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every logged search with its own result limit."""
    tables = TableReader(spark, data_dir)
    return search_log.run_phrase_searches(tables.searches(), tables.prices())


def search_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per search phrase to identify popular searches with no results or too many."""
    tables = TableReader(spark, data_dir)
    return search_log.hit_counts(tables.searches(), tables.prices())


def word_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every logged search with whole-word matching, ignoring word order and accents."""
    tables = TableReader(spark, data_dir)
    return search_log.run_keyword_searches(tables.searches(), tables.prices())


def search_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a spelling correction from the catalogue for each search word that matches no product."""
    tables = TableReader(spark, data_dir)
    return spelling.suggest_spellings(tables.searches(), tables.raw("precios"))
