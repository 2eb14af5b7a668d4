"""Parsing of pack sizes in product descriptions, such as ``400 GR``, ``2,25 lt`` and ``X 10 UN``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps each unit to its base unit (the ``measure``) and the number of units per base unit.
UNITS = {
    "kg": ("kg", 1),
    "k": ("kg", 1),
    "g": ("kg", 1000),
    "gr": ("kg", 1000),
    "grs": ("kg", 1000),
    "l": ("l", 1),
    "lt": ("l", 1),
    "lts": ("l", 1),
    "ml": ("l", 1000),
    "cc": ("l", 1000),
    "u": ("un", 1),
    "un": ("un", 1),
    "unid": ("un", 1),
}

_AMOUNT_PATTERN = "[0-9]++(?:[.,][0-9]++)?"
SIZE_PATTERN = (
    rf"(?i)(?<![a-z0-9.,]){_AMOUNT_PATTERN} *+(?:{'|'.join(UNITS)})(?![a-z0-9])"
)


def extract_last_size(description: Column) -> Column:
    """Extract the last pack size string from a description, or null if there is none."""
    return F.try_element_at(
        F.regexp_extract_all(description, F.lit(SIZE_PATTERN), 0), F.lit(-1)
    )


def parse_size(size: Column) -> Column:
    """Parse a size string into ``struct<measure, quantity>``, or null if the size is missing or zero."""
    base_unit, divisor = _lookup_unit(size)
    amount = _extract_amount(size).try_cast("double")
    return F.when(
        amount > 0,
        F.struct(base_unit.alias("measure"), (amount / divisor).alias("quantity")),
    )


def quantity_sort_key(size: Column) -> Column:
    """Build an arbitrary-precision sort key for sizes with the same base unit: ``1,1 L`` equals ``1100 CC``."""
    amount = _extract_amount(size)
    integer_part = F.substring_index(amount, ".", 1)
    fractional_part = F.concat(F.split_part(amount, F.lit("."), F.lit(2)), F.lit("000"))
    # The key is in thousandths of the base unit, so shift the decimal point three places for base-unit amounts.
    shift = F.when(_lookup_unit(size)[1] == 1, 3).otherwise(0)
    digits = F.ltrim(F.concat(integer_part, F.left(fractional_part, shift)), F.lit("0"))
    return F.struct(
        F.length(digits),
        digits,
        F.rtrim(F.substr(fractional_part, shift + 1), F.lit("0")),
    )


def _extract_amount(size: Column) -> Column:
    return F.translate(F.regexp_extract(size, _AMOUNT_PATTERN, 0), ",", ".")


def _lookup_unit(size: Column) -> list[Column]:
    """Look up a size's base unit and divisor in ``UNITS``."""
    unit = F.regexp_extract(F.lower(size), "[a-z]+", 0)
    return [
        F.map_from_arrays(F.lit(list(UNITS)), F.lit(list(values)))[unit]
        for values in zip(*UNITS.values())
    ]
