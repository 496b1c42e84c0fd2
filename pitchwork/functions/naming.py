"""File naming conventions and search queries for collected data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    format_string,
    left,
    length,
    lit,
    replace,
    substring_index,
    when,
)

_LOG_SUFFIX = "_h2h.csv"


def base_name(path: Column) -> Column:
    """Return the part of `path` after the last '/'."""
    return substring_index(path, "/", -1)


def log_file_name(team: Column, season: Column) -> Column:
    """Build the match log file name for a club and season."""
    return format_string(f"%s_%s{_LOG_SUFFIX}", _spaces_to_underscores(team), season)


def parse_log_file_name(path: Column) -> tuple[Column, Column]:
    """Parse (club, season) from a path ending in `<club>_<season>_h2h.csv`; nulls if no match."""
    name = base_name(path)
    suffix = substring_index(name, "_", -2)
    club_length = length(name) - length(suffix) - 1
    is_log = suffix.endswith(_LOG_SUFFIX) & (suffix != _LOG_SUFFIX) & (club_length > 0)
    club = replace(left(name, club_length), lit("_"), lit(" "))
    return when(is_log, club), when(is_log, substring_index(suffix, "_", 1))


def match_file_name(match_date: Column, home: Column, away: Column) -> Column:
    """Build the file name for a match's player stats."""
    return _spaces_to_underscores(
        format_string("%s_%s_vs_%s.csv", match_date.cast("string"), home, away)
    )


def player_file_name(player_id: Column, full_name: Column) -> Column:
    """Build the file name for a player's match stats."""
    return _spaces_to_underscores(
        format_string("player_%d_%s.csv", player_id, full_name)
    )


def dated_search_text(match_date: Column, home: Column, away: Column) -> Column:
    """Build the search query for a specific match on the scores site."""
    return format_string("%s vs %s %s", home, away, match_date.cast("string"))


def _spaces_to_underscores(text: Column) -> Column:
    return replace(text, lit(" "), lit("_"))
