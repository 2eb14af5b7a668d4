"""Helpers for small test corpora. All words, insults and languages are synthetic."""

import random
from functools import cache

import duckdb
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans.literals import literal_table
from tests.support.results import assert_same_rows, collect_rows

DOCS_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "ka": ["ka", "ri", "to", "na", "mi", "ku", "sa", "ho"],
    "ul": ["ul", "öm", "esh", "brä", "ign", "olt", "urg", "ßen"],
    "zé": ["zé", "oua", "ien", "que", "vre", "çon", "ail", "eux"],
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "row",
    "node",
    "group",
    "key",
    "size",
    "count",
    "lines",
    "removed",
    "position",
    "a.b",
]

# Force the join strategy used for tables that are too large to broadcast.
NO_BROADCAST_SETTINGS = {
    "spark.shelfwise.maxBroadcastBytes": "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def words(rng: random.Random, count: int, lang: str = "ka") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(count)
    ]


def prose(rng: random.Random, count: int, lang: str = "ka") -> str:
    return " ".join(words(rng, count, lang))


def table(
    spark: SparkSession, rows: list[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    """Build a DataFrame from ``rows``, adding columns whose names conflict with the operators' internal columns."""
    conflicting_columns = [F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return (
        literal_table(spark, rows, schema).coalesce(3).select("*", *conflicting_columns)
    )


def assert_matches_sql(actual: DataFrame, sql: str, folder: str) -> None:
    expected = _connect_duckdb(folder).sql(sql).to_arrow_table()
    assert_same_rows(actual.select(expected.column_names), collect_rows(expected))


def assert_no_python_in_plan(result: DataFrame) -> None:
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow", "ExistingRDD")
        if keyword in plan
    ]


@cache
def _connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection
