"""Default parameters for the built-in jobs."""

from datetime import UTC, date, datetime

# Staples that nearly every store sells.
STAPLE_EANS = (
    "2000000000015",
    "2000000000022",
    "2000000000039",
    "2000000000046",
    "2000000000053",
    "2000000000060",
)
DEFAULT_BASKET = STAPLE_EANS[:3]
DEFAULT_EAN = STAPLE_EANS[0]

DEFAULT_SEARCH_TEXT = "leche entera"
DEFAULT_SHOPPING_LIST = ("leche entera", "café molido", "yerba mate")

ARCHIVE_PREFIX = "precios_"
PARSED_FEED_DATE = date(2025, 3, 31)

# Cutoffs that split the logs by time, for incremental loads and train/test splits.
LOG_CUTOFF = datetime(2025, 3, 24, tzinfo=UTC)
LANDING_CUTOFF = datetime(2025, 4, 6, tzinfo=UTC)
LISTING_CUTOFF = date(2024, 12, 1)
