"""DataFrame helpers for header normalization, schema alignment, unions and null filtering."""

from collections import Counter
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.functions.names import quoted
from shelfwise.functions.text import WHITE_SPACE


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names. Raise ``ValueError`` if the result contains duplicates."""
    col_names = [name.strip(WHITE_SPACE).lower() for name in df.columns]
    if duplicates := [name for name, count in Counter(col_names).items() if count > 1]:
        raise ValueError(f"Several columns are called {', '.join(duplicates)}.")
    return df.toDF(*col_names)


def conform(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Select, order and cast columns to match the schema, filling missing columns with nulls."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    existing_cols = set(df.columns)
    return df.select(
        *[
            (F.col(quoted(field.name)) if field.name in existing_cols else F.lit(None))
            .cast(field.dataType)
            .alias(field.name)
            for field in fields
        ]
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union a small number of DataFrames by name, filling missing columns with nulls. Duplicate rows are kept."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def where_not_null(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any of the given columns. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(" AND ".join(f"{name} IS NOT NULL" for name in col_names))
