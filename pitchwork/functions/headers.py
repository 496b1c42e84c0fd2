"""Column expressions for the header rows of scraped tables and landed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_position,
    coalesce,
    concat_ws,
    format_string,
    get,
    lit,
    sequence,
    size,
    substring_index,
    transform,
    try_element_at,
    when,
)

from pitchwork.functions.arrays import bind, first_where

# Source headers for the row number and the five key columns of a player season.
RANK_HEADER = "Rk"
KEY_HEADERS = {
    "player": "Player",
    "nation": "Nation",
    "pos": "Pos",
    "squad": "Squad",
    "age": "Age",
}

# Maps each stat column in the player master to its header in source files and pages.
STAT_HEADERS = {
    "starts": "Starts",
    "minutes": "Min",
    "nineties": "90s",
    "gls": "Gls",
    "ast": "Ast",
    "crdy": "CrdY",
    "crdr": "CrdR",
    "xg": "xG",
    "npxg": "npxG",
    "xag": "xAG",
    "sh": "Sh",
    "cmp": "Cmp",
    "att": "Att",
    "sca": "SCA",
    "gca": "GCA",
    "tkl": "Tkl",
    "touches": "Touches",
}


def missing_headers(names: Column, required: Sequence[str]) -> Column:
    """Return the `required` headers missing from the `names` array, preserving their order."""
    return array_except(lit(list(required)), names)


def has_headers(names: Column, required: Sequence[str]) -> Column:
    """Check whether the `names` array contains all `required` headers."""
    return size(missing_headers(names, required)) == 0


def player_header(names: Column, preferred: Sequence[str] = ()) -> Column:
    """Return the first `preferred` header present, else the first header containing 'Player'."""
    exact_matches = [when(array_contains(names, name), name) for name in preferred]
    return coalesce(
        *exact_matches, first_where(names, lambda name: name.contains("Player"))
    )


def flatten_headers(header_rows: Column) -> Column:
    """Flatten a two-row header to 'upper_lower' names. For other row counts, use the last row."""

    def join_levels(lower: Column, index: Column) -> Column:
        placeholder = format_string("Unnamed: %d_level_0", index)
        return concat_ws(
            "_", coalesce(get(get(header_rows, 0), index), placeholder), lower
        )

    last_row = try_element_at(header_rows, lit(-1))
    return when(size(header_rows) == 2, transform(last_row, join_levels)).otherwise(
        last_row
    )


def strip_header_prefix(name: Column) -> Column:
    """Remove the upper-level prefix from a flattened header name."""
    return substring_index(name, "_", -1)


def make_names_unique(names: Column) -> Column:
    """Replace empty names with 'Unnamed: i' and suffix duplicates with '.1', '.2', etc.

    Suffixes that would collide with an existing name are skipped.
    """

    def fill_empty(name: Column, index: Column) -> Column:
        return when(name != "", name).otherwise(format_string("Unnamed: %d", index))

    def add_suffix(header: Column, name: Column, index: Column) -> Column:
        prior_count = size(
            F.filter(F.slice(header, 1, index), lambda other: other == name)
        )
        candidates = transform(
            sequence(lit(1), size(header)), lambda suffix: concat_ws(".", name, suffix)
        )
        return when(array_position(header, name) == index + 1, name).otherwise(
            get(array_except(candidates, header), prior_count - 1)
        )

    return bind(
        transform(names, fill_empty),
        lambda header: transform(
            header, lambda name, index: add_suffix(header, name, index)
        ),
    )
