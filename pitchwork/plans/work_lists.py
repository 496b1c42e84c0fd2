"""Work lists of the items that the collectors have not fetched yet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    lit,
    replace,
    when,
)

from pitchwork.functions.naming import log_file_name, match_file_name, player_file_name
from pitchwork.operators.joins import without
from pitchwork.operators.picking import last_per_key
from pitchwork.plans.match_pages import MATCH_KEY

# URL patterns for a club's match log and for searches on the scores and facts sites.
_LOG_URL_TEMPLATE = (
    "%s/en/squads/%s/%smatchlogs/all_comps/%s-Match-Logs-All-Competitions"
)
_SCORES_SEARCH_PATH = "/search/results?q="
_FACTS_SEARCH_PATH = "/search?q="


def filter_unsaved(df: DataFrame, saved_files: DataFrame, folder: str) -> DataFrame:
    """Return the rows whose `file_name` has no exact match among the files saved in `folder`."""
    return without(df, saved_files.where(col("folder") == folder), ["file_name"])


def match_logs(
    squads: DataFrame,
    saved_files: DataFrame,
    seasons: Sequence[str],
    most_recent_season: str,
    base_url: str,
) -> DataFrame:
    """Return the club seasons with no saved log. URLs use each club's last entry in `squads`."""
    season = col("season")
    # The site omits the season from the URL for its most recent season.
    season_path = when(season == most_recent_season, "").otherwise(
        concat(season, lit("/"))
    )
    url = format_string(
        _LOG_URL_TEMPLATE, lit(base_url), "squad_id", season_path, "slug"
    )
    candidates = (
        last_per_key(squads.drop("league_id"), ["team"], ["entry_id"])
        .withColumn("season", explode(array_distinct(lit(list(seasons)))))
        .withColumns({"file_name": log_file_name(col("team"), season), "url": url})
        .select("team", "season", "squad_id", "file_name", "url")
    )
    return filter_unsaved(candidates, saved_files, "h2h")


def get_distinct_matches(fixtures: DataFrame) -> DataFrame:
    """Return the distinct non-null match keys (date and clubs) across all leagues."""
    return fixtures.select(*MATCH_KEY).dropna().distinct()


def matches(fixtures: DataFrame, saved_files: DataFrame, base_url: str) -> DataFrame:
    """Return the played matches with no saved file, each with its search URL."""
    clubs = concat_ws(" ", "home", "away")
    candidates = get_distinct_matches(
        fixtures.where(col("home_goals").isNotNull())
    ).withColumns(
        {
            "file_name": match_file_name(*map(col, MATCH_KEY)),
            "search_url": _build_search_url(base_url + _SCORES_SEARCH_PATH, clubs),
        }
    )
    return filter_unsaved(candidates, saved_files, "matches")


def players(directory: DataFrame, saved_files: DataFrame) -> DataFrame:
    """Return the players in `directory` that have no saved file."""
    file_name = player_file_name(col("player_id"), col("full_name"))
    candidates = directory.select(
        "player_id", "full_name", file_name.alias("file_name")
    )
    return filter_unsaved(candidates, saved_files, "players")


def with_player_search_urls(
    df: DataFrame, scores_site: str, facts_site: str
) -> DataFrame:
    """Add the scores and facts site search URLs for each player's full name."""
    name = col("full_name")
    return df.withColumns(
        {
            "scores_url": _build_search_url(scores_site + _SCORES_SEARCH_PATH, name),
            "facts_url": _build_search_url(facts_site + _FACTS_SEARCH_PATH, name),
        }
    )


def _build_search_url(url_prefix: str, query: Column) -> Column:
    return concat(lit(url_prefix), replace(query, lit(" "), lit("+")))
