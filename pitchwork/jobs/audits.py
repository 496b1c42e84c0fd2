"""Data quality audits for the raw tables. These jobs return findings without writing tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode

from pitchwork.plans import (
    appearances,
    fixtures,
    identities,
    meetings,
    player_seasons,
    quality,
)
from pitchwork.settings import MATCH_SEASONS
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import materialize


def csv_header_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each landed stats file to check whether it can be merged.

    Returns one row per file with its status ('ok', 'missing_keys' or 'unreadable'), size and number
    of empty columns.
    """
    return quality.validate_headers(RawTables(spark, data_dir).read("landed_files"))


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift among stats files of the same type.

    A column is expected if it appears in more than half of the files of that type. Returns one row
    per file and missing or extra column, as an early warning that the source site has changed.
    """
    headers = quality.extract_stat_file_headers(
        RawTables(spark, data_dir).read("landed_files")
    )
    return quality.detect_schema_drift(materialize(headers))


def stat_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and numeric range of each scraped column.

    Returns one row per season, table type and stat column in `season_stats`.
    """
    return quality.profile_columns(RawTables(spark, data_dir).read("season_stats"))


def junk_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the junk-row filter rules to identify any that would drop valid player rows.

    Returns one row per `season_stats` row that any rule would drop, with a flag per rule.
    """
    return quality.find_junk_rows(RawTables(spark, data_dir).read("season_stats"))


def rejected_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that fail to parse as the expected number, date or score.

    Cleaning silently converts these to null. Returns one row per table, column and raw value, so a
    new format shows up as a high count.
    """
    raw = RawTables(spark, data_dir)
    return quality.count_rejected_values(
        raw.read("season_stats"), raw.read("fixture_rows"), raw.read("match_logs")
    )


def mirrored_log_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find meetings with conflicting match logs; the meeting master keeps only one version.

    Returns one row per affected meeting, indicating whether the result or the goals conflict.
    """
    return meetings.find_conflicts(RawTables(spark, data_dir).read("match_logs"))


def fixtures_logs_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile fixture scores against the match logs.

    Each played fixture gets a status of 'agrees', 'differs', 'no_log_score' or 'not_logged'.
    """
    raw = RawTables(spark, data_dir)
    return quality.reconcile_scores(
        fixtures.current(raw.read("fixture_rows")),
        meetings.history(raw.read("match_logs")),
    )


def match_collection_gaps(
    spark: SparkSession, data_dir: str, seasons: Sequence[str] = MATCH_SEASONS
) -> DataFrame:
    """Find played matches in `seasons` that are missing player stats for either club.

    A saved file does not guarantee complete data. Returns one row per incomplete match, with each
    side's player count in `player_matches`. Club names are first canonicalized in both sources, so
    spelling variants are not reported as gaps.
    """
    raw = RawTables(spark, data_dir)
    season_filter = col("season").isin(*seasons)
    lineups = materialize(
        appearances.lineups(raw.read("player_matches")).where(season_filter)
    )
    schedule = fixtures.current(raw.read("fixture_rows").where(season_filter))
    played_fixtures = materialize(
        schedule.dropna(subset=["home_goals"]).select(
            "season", "match_date", "home", "away"
        )
    )
    names_by_source = {
        "fixtures": fixtures.unpivot_sides(played_fixtures).select("squad"),
        "matches": lineups.select(explode(array("team", "opponent"))),
    }
    reference_clubs = raw.read("squads", optional=True).select("team")
    aliases = materialize(
        identities.build_club_aliases(reference_clubs, names_by_source)
    )
    return quality.find_collection_gaps(
        identities.with_canonical_club_names(played_fixtures, aliases, "home", "away"),
        identities.with_canonical_club_names(lineups, aliases, "team", "opponent"),
    )


def season_totals_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the scraped season totals used for model training against match-level stats.

    Returns one row per season, club and player name, with minutes and goals from both sources and a
    status of 'agrees', 'differs', 'no_matches' or 'no_table_row'.
    """
    raw = RawTables(spark, data_dir)
    match_stats = appearances.current(
        raw.read("player_matches"), "season", "team", "player_name", "minutes", "goals"
    )
    return quality.reconcile_totals(
        player_seasons.consolidate(raw.read("season_stats")), match_stats
    )


def team_name_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find club names missing from a source, which zeroes their players' head-to-head features.

    Returns one row per season and exact spelling, with its count in each source.
    """
    raw = RawTables(spark, data_dir)
    return quality.compute_name_coverage(
        player_seasons.consolidate(raw.read("season_stats")),
        fixtures.current(raw.read("fixture_rows")),
        meetings.history(raw.read("match_logs")),
        raw.read("squads"),
    )
