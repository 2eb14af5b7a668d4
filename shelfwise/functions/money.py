"""Expressions for monetary values. Amounts are decimals, so sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,4)"
MONEY_SUM_TYPE = "decimal(28,4)"
MONEY_TOTAL_TYPE = "decimal(28,2)"

# Where decimals are not supported, prices are stored exactly as fixed-point integers with this scale factor.
UNITS_PER_PESO = 10_000

_MANTISSA_PATTERN = r"(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_NUMBER_PATTERN = rf"\A *+[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})? *+\z"

# Effectively zero, but unsafe to cast: 1e-99999999 would compute an enormous power of ten, and 0e99 fails.
_EXTREME_ZERO_PATTERN = rf"\A *+[+-]?(?:{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5,}}|(?=[0.]++[eE]){_MANTISSA_PATTERN}[eE]\+?[0-9]++) *+\z"


def parse_price(name: str) -> Column:
    """Parse price strings with ``.`` as the decimal separator. Invalid or overflowing values become null."""
    raw = F.col(name)
    return F.coalesce(
        F.when(raw.rlike(_NUMBER_PATTERN), raw.try_cast(MONEY_TYPE)),
        F.when(raw.rlike(_EXTREME_ZERO_PATTERN), 0),
    )


def round_money(amount: Column) -> Column:
    """Round half up to cents. Totals are rounded once, after summing."""
    return F.round(amount, 2).cast(MONEY_TOTAL_TYPE)


def to_units(price: Column) -> Column:
    """Convert a price to a fixed-point integer in ten-thousandths of a peso."""
    return (price * UNITS_PER_PESO).cast("bigint")


def from_units(units: Column) -> Column:
    """Convert fixed-point units back to a decimal price. Inverse of ``to_units``."""
    return (units.cast("decimal(18,0)") / UNITS_PER_PESO).cast(MONEY_TYPE)


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two money columns as doubles, since decimal division would lose precision."""
    return F.col(numerator).cast("double") / F.col(denominator).cast("double")


def is_discount(promo_price: Column, list_price: Column) -> Column:
    """Check whether a promotional price is positive and below the list price. Never returns null."""
    return F.coalesce((promo_price > 0) & (promo_price < list_price), F.lit(False))
