"""Jobs for the fantasy game's players, prices and gameweeks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwork.operators.columns import map_to_columns
from pitchwork.plans import fixtures, game, head_to_head, meetings
from pitchwork.settings import LEADERBOARD_SIZE
from pitchwork.sources import api_replies
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import cached
from pitchwork.sources.warehouse import Warehouse


def player_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each player's name, club, position and price from the latest snapshots.

    A league's latest response in `api_snapshots` may be invalid, so the latest valid one is used
    and invalid ones are reported in `reports/snapshot_fetches`. Club and position codes that the
    response does not define map to 'Unknown'.
    """
    warehouse = Warehouse(spark, out_dir)
    with cached(_load_snapshots(spark, data_dir)) as snapshots:
        warehouse.report("snapshot_fetches", api_replies.filter_invalid(snapshots))
        return warehouse.table("player_directory").replace(
            game.build_player_directory(snapshots)
        )


def gameweek_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each player's latest gameweek history, adding new API fields as string columns.

    Returns one row per entry in the latest valid response in `api_histories`. Players without a
    valid response are reported in `reports/players_without_history`.
    """
    warehouse = Warehouse(spark, out_dir)
    responses = RawTables(spark, data_dir).read("api_histories")
    with cached(
        game.select_preferred_histories(game.parse_full_histories(responses))
    ) as histories:
        warehouse.report(
            "players_without_history", game.players_without_history(histories)
        )
        gameweeks = map_to_columns(
            game.extract_full_gameweeks(histories), "other_fields"
        )
        stored_df = warehouse.table("gameweek_history").replace(gameweeks)
    return stored_df.select("player_id", "entry_no", *game.ENTRY_FIELDS)


def player_price_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each player's price and club history as an SCD Type 2 table.

    The game only exposes current prices, so history is reconstructed from all valid snapshots.
    Returns one row per validity period; `valid_to` is null for the current period.
    """
    periods = game.build_price_periods(_load_snapshots(spark, data_dir))
    return Warehouse(spark, out_dir).table("player_price_history").replace(periods)


def player_gameweek_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's form before each gameweek.

    Form is the rolling mean of points, minutes and expected goals over the previous five gameweeks.
    """
    return game.with_form(_load_gameweeks(spark, data_dir, *game.FORM_FIELDS)).select(
        "player_id", "entry_no", "kickoff_time", "total_points", *game.FORM_COLUMNS
    )


def gameweek_proxy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare proxy points from the models' scoring rule with the actual points awarded.

    The rule excludes bonus points and clean sheets. Returns one row per gameweek, with the
    residual in `unexplained_points`.
    """
    gameweeks = _load_gameweeks(spark, data_dir, *game.SCORED_FIELDS)
    return game.proxy_points(
        gameweeks, game.build_player_directory(_load_snapshots(spark, data_dir))
    )


def best_value_players(
    spark: SparkSession, data_dir: str, count: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank each league's players by points per unit price.

    Returns the top `count` per league among players with more than 90 minutes.
    """
    gameweeks = _load_gameweeks(spark, data_dir, "fixture", "total_points", "minutes")
    return game.rank_best_value_players(
        gameweeks, game.build_player_directory(_load_snapshots(spark, data_dir)), count
    )


def next_fixture_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's next opponent and their club's head-to-head record against it.

    There is one row per player whose club has an upcoming fixture in the player's league. Clubs
    are joined on exact name.
    """
    raw = RawTables(spark, data_dir)
    return head_to_head.find_next_opponents(
        game.build_player_directory(_load_snapshots(spark, data_dir)),
        fixtures.filter_upcoming(fixtures.current(raw.read("fixture_rows"))),
        meetings.history(raw.read("match_logs")),
    )


def _load_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return game.parse_snapshots(RawTables(spark, data_dir).read("api_snapshots"))


def _load_gameweeks(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    responses = RawTables(spark, data_dir).read("api_histories")
    return game.extract_gameweeks(game.parse_histories(responses, fields))
