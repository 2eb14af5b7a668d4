"""Plain SQL statements of what the queries return, in DuckDB's dialect, over the raw tables.

They are written for clarity rather than scale. The tests run them and compare the results.
"""

import re
from importlib.resources import files

_COMMON_SQL_FILE = "_common.sql"


def list_statement_names() -> list[str]:
    """The queries that have a statement."""
    found = (entry.name for entry in files(__name__).iterdir())
    return sorted(
        name.removesuffix(".sql")
        for name in found
        if name.endswith(".sql") and name != _COMMON_SQL_FILE
    )


def load_statement(name: str) -> str:
    """A query's statement, preceded by those of the common table expressions that it needs."""
    body = files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    needed: list[str] = []
    for definition in reversed(
        files(__name__)
        .joinpath(_COMMON_SQL_FILE)
        .read_text("utf-8")
        .strip()
        .split("\n\n")
    ):
        defined = re.search(r"^(\w+) AS \(", definition, re.MULTILINE)[1]
        if re.search(rf"\b{defined}\b", "\n".join([body, *needed])):
            needed.insert(0, definition)
    return (
        "WITH\n" + ",\n".join(needed) + f"\nSELECT * FROM (\n{body})"
        if needed
        else body
    )
