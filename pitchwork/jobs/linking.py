"""Entity resolution jobs that match players and clubs across sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, when

from pitchwork.jobs import forecasts, stages
from pitchwork.models.profiles import PREDICTION
from pitchwork.operators.joins import lookup
from pitchwork.plans import (
    appearances,
    fixtures,
    game,
    head_to_head,
    identities,
    meetings,
    player_seasons,
)
from pitchwork.session import run_concurrently
from pitchwork.settings import LEADERBOARD_SIZE
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import materialize
from pitchwork.sources.warehouse import Warehouse


def directory_stats_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each fantasy player to the latest season's scraped stats.

    The stats have no player ids, so the join key is club and name, normalized for case, accents
    and whitespace. Returns one row per player, with a null `stat_id` if unmatched.
    """
    raw = RawTables(spark, data_dir)
    stat_rows = raw.read("season_stats")
    season = player_seasons.get_latest_season(
        stat_rows.where(player_seasons.is_player_row())
    )
    return identities.link_to_season_rows(
        game.build_player_directory(game.parse_snapshots(raw.read("api_snapshots"))),
        player_seasons.consolidate(stat_rows.where(col("season") == season)),
    )


def forecast_value_ranking(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    count: int = LEADERBOARD_SIZE,
) -> DataFrame:
    """Return each league's top players by the base model's predicted points per unit price.

    The model identifies players by name, while the game uses ids. Players who cannot be linked
    have no forecast and are reported in `reports/unlinked_players`.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    predictions, directory = run_concurrently(
        spark,
        lambda: forecasts.predict_base_report(
            spark, data_dir, warehouse.folder.path, model_dir
        ),
        lambda: materialize(
            game.build_player_directory(game.parse_snapshots(raw.read("api_snapshots")))
        ),
    )
    master_table = warehouse.table(stages.PLAYER_MASTER)
    latest_season_df = master_table.read(
        [player_seasons.get_latest_season(master_table.read())]
    )
    links = materialize(identities.link_to_season_rows(directory, latest_season_df))
    problem = when(col("stat_id").isNull(), "no season row").alias("problem")
    report_df = links.select("player_id", "full_name", "team_name", problem)
    warehouse.report("unlinked_players", report_df)
    scores = lookup(links, predictions, ["stat_id"], "inner").select(
        "player_id", "stat_id", PREDICTION
    )
    return game.rank_by_points_per_price(directory, scores, PREDICTION, count)


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the player ids in the per-match stats that belong to the same person.

    A player can get a new id, for example after a transfer. Returns one row per id, with the lowest
    id in its group as `person_id`. Players with the same name and club cannot be distinguished.
    """
    player_matches = RawTables(spark, data_dir).read("player_matches")
    return identities.resolve_player_identities(
        appearances.current(player_matches, "team", "player_name")
    )


def team_alias_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve club aliases across the five sources to one canonical name per club.

    Returns one row per alias, with the canonical `team`, the matching `rule` and the sources it
    appears in. Used by `player_h2h_features_resolved`.
    """
    raw = RawTables(spark, data_dir)
    directory = game.build_player_directory(
        game.parse_snapshots(raw.read("api_snapshots"))
    )
    names_by_source = {
        "stats": raw.read("season_stats")
        .where(player_seasons.is_player_row())
        .select("squad"),
        "fixtures": fixtures.unpivot_sides(
            fixtures.parse_fixtures(raw.read("fixture_rows"))
        ).select("squad"),
        "logs": meetings.reports(raw.read("match_logs")).select(
            explode(array("team", "opponent"))
        ),
        "game": directory.select("team_name").where(col("team_name") != game.UNKNOWN),
    }
    return identities.build_club_aliases(
        raw.read("squads").select("team"), names_by_source
    )


def player_h2h_features_resolved(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the head-to-head features after canonicalizing club names in all sources.

    Players with a misspelt club get that club's record instead of zeros, and meetings logged under
    different spellings are deduplicated. Overwrites the `player_h2h_features` table.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    aliases = materialize(team_alias_resolution(spark, data_dir))

    def canonicalize(df: DataFrame, *columns: str) -> DataFrame:
        return identities.with_canonical_club_names(df, aliases, *columns)

    master_df = canonicalize(
        player_seasons.consolidate(raw.read("season_stats")), "squad"
    )
    schedule = canonicalize(fixtures.current(raw.read("fixture_rows")), "home", "away")
    match_reports = canonicalize(
        meetings.reports(raw.read("match_logs")), "team", "opponent"
    )
    meetings_df = meetings.first_reports(meetings.with_pair_key(match_reports))
    club_seasons = head_to_head.aggregate_club_seasons(
        head_to_head.build_fixture_history(schedule, meetings_df)
    )
    features = player_seasons.build_h2h_features(master_df, club_seasons)
    return warehouse.table(stages.H2H_FEATURES).replace(features, ["season"])
