"""Helpers for file names and column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RETAILER_ROLE = "retailer"
STORES_ROLE = "stores"
PRICES_ROLE = "prices"

# Maps each role to its (required, forbidden) file name keywords.
ROLE_KEYWORDS = {
    RETAILER_ROLE: ("comercio", "sucursal"),
    STORES_ROLE: ("sucursal", None),
    PRICES_ROLE: ("productos", None),
}
ROLES = list(ROLE_KEYWORDS)


def base_name(path: Column) -> Column:
    """Return the part of a path after the last ``/``."""
    return F.substring_index(path, "/", -1)


def has_role(path: Column, role: str) -> Column:
    """Check whether a file's base name matches a role, ignoring case and parent directories like ``comercio-1/``."""
    required, forbidden = ROLE_KEYWORDS[role]
    name = F.lower(base_name(path))
    return (
        name.contains(required) & ~name.contains(forbidden)
        if forbidden
        else name.contains(required)
    )


def quoted(name: str) -> str:
    """Quote a column name from a source file, which may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
