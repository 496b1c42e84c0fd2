"""Clean and compare names. Whitespace handling is Unicode-aware and covers non-breaking spaces."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from pitchwork.functions.arrays import bind


def regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a group from the first match of `pattern`; null (not empty) if there is no match."""
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return regexp_replace(text, r"(?U)\A\s+|(?<!\s)\s++\z", "")


def normalize_whitespace(text: Column) -> Column:
    """Trim `text` and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return bind(text, lambda bound: when(bound != "", bound))


def contains_ignore_case(text: Column, substring: Column) -> Column:
    """Check whether `text` contains the literal `substring`, ignoring case but not accents."""
    return lower(text).contains(lower(substring))


def looks_like_header(cell: Column) -> Column:
    """Check whether a row's first cell indicates a repeated header row. Never returns null."""
    return coalesce(cell.rlike("(?i)rk|player"), lit(False))


def strip_name_slug(name: Column) -> Column:
    """Remove the URL slug that exports append to a player's name after a backslash."""
    return strip(substring_index(name, "\\", 1))


def normalize_name(name: Column) -> Column:
    """Normalize a name for matching: lowercase and strip the slug, accents and extra whitespace."""

    @arrow_udf("string")
    def normalize_nfd(texts: pa.Array) -> pa.Array:
        return pc.utf8_normalize(texts, "NFD")

    unaccented = regexp_replace(
        normalize_nfd(substring_index(name, "\\", 1)), r"\p{M}+", ""
    )
    return normalize_whitespace(lower(unaccented))
