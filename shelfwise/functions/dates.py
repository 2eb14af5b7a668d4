"""Date expressions that are independent of the session time zone and locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekdays from Monday to Sunday, as spelled in archive file names.
WEEKDAYS = ["lunes", "martes", "miercoles", "jueves", "viernes", "sabado", "domingo"]

_SECONDS_PER_DAY = 86_400


def utc_epoch_day(timestamp: Column) -> Column:
    """Return the number of whole UTC days from 1970-01-01 to a timestamp."""
    return F.floor(F.unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_epoch_day(timestamp))


def weekday_name(date_col: Column) -> Column:
    """Return a date's weekday name from ``WEEKDAYS``."""
    return F.get(F.lit(WEEKDAYS), F.weekday(date_col))


def archive_name(feed_date: Column, prefix: str) -> Column:
    """The name under which a day's archive is published, such as ``precios_lunes.zip``."""
    return F.concat(F.lit(prefix), weekday_name(feed_date), F.lit(".zip"))
