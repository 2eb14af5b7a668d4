"""Cleanup of identifiers exported as floats, and barcode validation."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField

from shelfwise.columns import ID_COLUMNS

# Artifacts left when a retailer's export coerces an identifier to a float.
FLOAT_SUFFIX = ".0"
MISSING_ID = "nan"

# Barcodes have 8, 12, 13 or 14 digits. The shorter formats are equivalent to GTIN-14 when left-padded with zeros.
_BARCODE_PATTERN = r"\A(?:[0-9]{8}|[0-9]{12,14})\z"
BARCODE_DIGITS = 14


def number_to_text(number: Column) -> Column:
    """Format a numeric identifier as a string, using plain digits for integral values and null for NaN.

    A plain cast would turn the barcode 2000000000015.0 into ``2.000000000015E12``.
    """
    integer_value = number.try_cast("decimal(38,0)")
    return F.when(integer_value == number, integer_value.cast("string")).when(
        ~F.isnan(number), number.cast("string")
    )


def strip_float_suffix(name: str) -> Column:
    """Strip one trailing ``.0`` from a string column. ``1.00`` is unchanged, and ``1.0.0`` becomes ``1.0``."""
    stripped_sql = f"left({name}, length({name}) - {len(FLOAT_SUFFIX)})"
    return F.expr(f"if(endswith({name}, '{FLOAT_SUFFIX}'), {stripped_sql}, {name})")


def nan_to_null(name: str) -> Column:
    """Replace the exact string ``nan`` with null in a string column."""
    return F.nullif(name, F.lit(MISSING_ID))


def clean_id(name: str) -> Column:
    """Apply ``strip_float_suffix``, then ``nan_to_null``. Nothing is trimmed or padded, so leading zeros are kept."""
    return F.when(
        F.expr(f"{name} NOT IN {get_raw_id_variants([MISSING_ID])}"),
        strip_float_suffix(name),
    )


def clean_ids(df: DataFrame) -> DataFrame:
    """Clean all identifier columns present, regardless of type, leaving other columns unchanged.

    Not idempotent: a second pass would strip another ``.0`` from ``1.0.0``.
    """
    id_fields = [field for field in df.schema if field.name in ID_COLUMNS]
    if casts := {
        field.name: _cast_to_string(field)
        for field in id_fields
        if not isinstance(field.dataType, StringType)
    }:
        df = df.withColumns(casts)
    return df.withColumns({field.name: clean_id(field.name) for field in id_fields})


def get_raw_id_variants(cleaned_ids: Iterable[str | None]) -> tuple[str, ...]:
    """Return every raw string that may normalize to one of the given identifiers.

    A filter on raw values can be pushed down to the Parquet scan; a filter on the cleaned column cannot.
    """
    return tuple(
        value + suffix
        for value in cleaned_ids
        if value is not None
        for suffix in ("", FLOAT_SUFFIX)
    )


def classify_barcode(ean: Column) -> Column:
    """Classify a barcode as ``missing``, ``malformed``, ``bad_check_digit`` or ``valid`` using the GTIN rules."""
    padded = F.lpad(ean, BARCODE_DIGITS, "0")
    positions = range(1, BARCODE_DIGITS + 1)
    checksum = sum(
        F.substring(padded, pos, 1).try_cast("int") * (3 if pos % 2 else 1)
        for pos in positions
    )
    return (
        F.when(ean.isNull(), "missing")
        .when(~ean.rlike(_BARCODE_PATTERN), "malformed")
        .when(checksum % 10 != 0, "bad_check_digit")
        .otherwise("valid")
    )


def _cast_to_string(field: StructField) -> Column:
    value = F.col(field.name)
    return (
        number_to_text(value)
        if isinstance(field.dataType, FractionalType)
        else value.cast("string")
    )
