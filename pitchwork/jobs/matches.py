"""Jobs for per-match player stats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwork.plans import appearances
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import materialize
from pitchwork.sources.warehouse import Warehouse


def player_match_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the latest version of each appearance to `player_matches`, partitioned by season.

    The raw `player_matches` table contains duplicates and corrections. A correction replaces the
    entire row for that player and date.
    """
    latest_df = appearances.current(_load_player_matches(spark, data_dir))
    return (
        Warehouse(spark, out_dir).table("player_matches").replace(latest_df, ["season"])
    )


def player_opponent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the player's prior record against the opponent for each appearance.

    Includes earlier matches regardless of which club the player was at.
    """
    return appearances.opponent_history(_load_player_matches(spark, data_dir))


def player_match_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate appearances by season, with rates and the player's share of the club's chances.

    Returns one row per season, club and player, so a transferred player has one for each club.
    """
    rates = materialize(appearances.season_rates(_load_player_matches(spark, data_dir)))
    return appearances.with_club_share(rates)


def formation_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attacking stats by formation and opposing formation.

    Returns one row per pair of formations, with goals, shots and expected goals per match.
    """
    return appearances.formation_matchups(_load_player_matches(spark, data_dir))


def approx_collection_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct player and club counts in the scraped matches for each period.

    A sudden drop indicates that a scraper has stopped. Returns one row per month, one per season
    and a grand total; the estimates are usually within 2%.
    """
    return appearances.estimate_coverage(_load_player_matches(spark, data_dir))


def _load_player_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("player_matches")
