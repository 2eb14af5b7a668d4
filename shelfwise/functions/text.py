"""Text expressions: phrase matching for product search, normalization and accent-insensitive tokenization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters with Unicode's White_Space property.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)

_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


def fold(text: Column) -> Column:
    """Trim whitespace and lowercase. Used to normalize search queries and column names."""
    return F.lower(F.btrim(text, F.lit(WHITE_SPACE)))


def is_not_blank(text: Column) -> Column:
    """Check whether a string contains anything other than spaces. Returns null for null input."""
    return F.trim(text) != ""


def wildcard_pattern(phrase: Column) -> Column:
    """Convert a wildcard phrase to a regular expression, or return null if it has no wildcards.

    ``%`` matches any sequence of characters, ``_`` matches exactly one, and backslashes are literal.
    Each segment is an atomic group that takes its leftmost match, which avoids the catastrophic
    backtracking of ``LIKE`` when a phrase with many ``%`` is matched against a long description.
    """
    escaped = F.regexp_replace(phrase, r"[\p{Punct}&&[^%_]]", r"\\$0")
    segments = F.regexp_replace(F.translate(escaped, "_", "."), "%+", ")(?>.*?")
    return F.when(
        phrase.rlike("[%_]"), F.concat(F.lit(r"(?s)\A(?>.*?"), segments, F.lit(")"))
    )


def contains_phrase(lower_text: Column, phrase: Column, pattern: Column) -> Column:
    """Check whether lowercase text contains a phrase normalized by ``fold``, given its ``wildcard_pattern``."""
    # Check the length first to avoid compiling excessively long patterns from a search log.
    is_long_enough = F.length(lower_text) >= F.length(F.replace(phrase, F.lit("%")))
    return F.when(pattern.isNull(), lower_text.contains(phrase)).otherwise(
        is_long_enough & F.rlike(lower_text, pattern)
    )


def matches_search(description: Column, text: str | None) -> Column:
    """Check whether a description contains the search query, ignoring case. A blank query matches nothing."""
    phrase = fold(F.lit(text or ""))
    return (phrase != "") & contains_phrase(
        F.lower(description), phrase, wildcard_pattern(phrase)
    )


def char_ngrams(text: Column, size: int) -> Column:
    """Return the distinct, overlapping character n-grams of length ``size``."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{size}}}))."), 1)
    )


def fold_case_and_accents(text: Column) -> Column:
    """Lowercase text and strip its accents."""
    return F.lower(F.regexp_replace(_normalize_nfd(text), r"\p{M}+", ""))


def words(text: Column) -> Column:
    """Split text into lowercase, accent-free alphanumeric tokens, preserving their order."""
    return F.regexp_extract_all(
        fold_case_and_accents(text), F.lit(f"[{_LETTER_OR_DIGIT}]+"), 0
    )


def normalize_alphanumeric(text: Column) -> Column:
    """Lowercase text and strip accents and non-alphanumeric characters."""
    return F.regexp_replace(
        F.lower(_normalize_nfd(text)), f"[^{_LETTER_OR_DIGIT}]+", ""
    )


@F.arrow_udf(StringType())
def _normalize_nfd(texts: pa.Array) -> pa.Array:
    """Apply Unicode NFD normalization, for which Spark has no built-in function."""
    return pc.utf8_normalize(texts, "NFD")
