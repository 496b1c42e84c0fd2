"""Data quality checks that report what cleaning would drop, mask or fail to match."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    count_if,
    create_map,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    regexp_extract,
    reverse,
    size,
    when,
)

from pitchwork.functions.football import club_pair
from pitchwork.functions.headers import KEY_HEADERS, missing_headers, player_header
from pitchwork.functions.naming import base_name
from pitchwork.functions.parsing import is_number, parse_score, to_date, to_number
from pitchwork.functions.text import normalize_name, looks_like_header
from pitchwork.operators.columns import union_all, with_computed
from pitchwork.operators.joins import lookup
from pitchwork.plans.fixtures import OTHER_SIDE, unpivot_sides
from pitchwork.plans.meetings import MEETING_KEY, is_log_file, with_pair_key
from pitchwork.plans.player_seasons import STAT_COLUMNS, is_player_row
from pitchwork.sources import csv_files

_STAT_FILE_PATTERN = r"(?s)\A(.*?)_stats_.*\.csv\z"


def validate_headers(files: DataFrame) -> DataFrame:
    """Report whether each landed stat file can be merged, with header and record metrics."""
    path = col("path")
    columns = col("columns")
    records = col("records")
    parsed = csv_files.parse(files.where(csv_files.is_csv(path) & ~is_log_file(path)))
    missing_keys = missing_headers(columns, KEY_HEADERS.values())
    empty_cols = F.filter(
        columns,
        lambda _, index: forall(records, lambda cells: get(cells, index).isNull()),
    )
    return parsed.select(
        "path",
        when(columns.isNull(), "unreadable")
        .when(size(missing_keys) > 0, "missing_keys")
        .otherwise("ok")
        .alias("status"),
        when(size(missing_keys) > 0, array_join(missing_keys, ",")).alias(
            "missing_keys"
        ),
        player_header(columns, preferred=["Player", "Player_Player"]).alias(
            "player_column"
        ),
        array_size(records).cast("bigint").alias("record_count"),
        array_size(columns).alias("column_count"),
        array_size(empty_cols).alias("empty_columns"),
    )


def extract_stat_file_headers(files: DataFrame) -> DataFrame:
    """Return (path, kind, columns) for each readable `<kind>_stats_*.csv` file under `raw/`."""
    file_name = base_name(col("path"))
    parsed = csv_files.parse(
        files.where(
            col("path").startswith("raw/") & file_name.rlike(_STAT_FILE_PATTERN)
        )
    )
    return parsed.where(col("problem").isNull()).select(
        "path",
        regexp_extract(file_name, _STAT_FILE_PATTERN, 1).alias("kind"),
        "columns",
    )


def detect_schema_drift(headers: DataFrame) -> DataFrame:
    """Report each file's missing and extra columns relative to the majority schema of its kind."""
    # Append a null sentinel column to every file so that the maximum count equals the file count.
    column_counts = (
        headers.select(
            "kind", explode(array_append("columns", None)).alias("column_name")
        )
        .groupBy("kind", "column_name")
        .count()
    )
    file_counts = column_counts.groupBy("kind").agg(F.max("count").alias("files"))
    # The collected list is bounded: majority columns number at most twice the mean header width.
    expected_schemas = (
        lookup(column_counts, file_counts, ["kind"])
        .where(col("count") * 2 > col("files"))
        .groupBy("kind")
        .agg(collect_list("column_name").alias("template"))
    )
    differences = create_map(
        lit("missing"),
        array_except("template", "columns"),
        lit("extra"),
        array_except("columns", "template"),
    )
    return (
        lookup(headers, expected_schemas, ["kind"])
        .select("path", "kind", explode(differences).alias("drift", "names"))
        .select("path", explode("names").alias("column_name"), "kind", "drift")
    )


def profile_columns(stat_rows: DataFrame) -> DataFrame:
    """Profile each raw stat column's completeness and numeric values, by season and kind."""
    return (
        stat_rows.where(is_player_row())
        .unpivot(["season", "kind"], STAT_COLUMNS, "column_name", "text")
        .withColumn("number", to_number(col("text")))
        .groupBy("season", "kind", "column_name")
        .agg(
            count("*").alias("row_count"),
            count("text").alias("filled_count"),
            count("number").alias("number_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            (count("text") == 0).alias("is_empty"),
        )
    )


def find_junk_rows(stat_rows: DataFrame) -> DataFrame:
    """Return the scraped rows that at least one of the four junk-row rules would drop."""
    flags = {
        "rank_not_number": ~is_player_row(),
        "rank_is_header": looks_like_header(col("rk")),
        "name_has_player": col("player").contains("Player").eqNullSafe(True),
        "name_missing": col("player").isNull(),
    }
    return (
        stat_rows.select("row_id", "rk", "player")
        .withColumns(flags)
        .where(greatest(*flags))
    )


def count_rejected_values(
    stat_rows: DataFrame, fixture_rows: DataFrame, log_lines: DataFrame
) -> DataFrame:
    """Count occurrences of each raw value that cleaning converts to null, by table and column."""

    def is_date(text: Column) -> Column:
        return to_date(text).isNotNull()

    def is_score(text: Column) -> Column:
        home_goals, away_goals = parse_score(text)
        return home_goals.isNotNull() & away_goals.isNotNull()

    rejected = union_all(
        [
            _find_rejected_cells("season_stats", stat_rows, STAT_COLUMNS, is_number),
            _find_rejected_cells(
                "fixture_rows", fixture_rows, ["wk", "home_xg", "away_xg"], is_number
            ),
            _find_rejected_cells("fixture_rows", fixture_rows, ["match_date"], is_date),
            _find_rejected_cells("fixture_rows", fixture_rows, ["score"], is_score),
            _find_rejected_cells(
                "match_logs", log_lines, ["goals_for", "goals_against"], is_number
            ),
            _find_rejected_cells("match_logs", log_lines, ["match_date"], is_date),
        ]
    )
    return rejected.groupBy(*rejected.columns).agg(count("*").alias("cell_count"))


def reconcile_scores(fixtures: DataFrame, meetings: DataFrame) -> DataFrame:
    """Compare each played fixture's score with the score in the match logs."""
    required_cols = ("match_date", "home", "away", "home_goals", "away_goals")
    played_fixtures = with_computed(
        fixtures.select("row_id", *required_cols),
        **{name: col(name) for name in required_cols},
    ).dropna()
    log_scores = with_pair_key(meetings).select(
        *MEETING_KEY, "team", array("goals_for", "goals_against").alias("goals")
    )
    goals = when(col("team") == col("home"), col("goals")).otherwise(reverse("goals"))
    status = (
        when(col("team").isNull(), "not_logged")
        .when(goals[0].isNull() | goals[1].isNull(), "no_log_score")
        .when(
            (goals[0] == col("home_goals")) & (goals[1] == col("away_goals")), "agrees"
        )
        .otherwise("differs")
    )
    return lookup(
        played_fixtures.withColumns(club_pair("home", "away")), log_scores, MEETING_KEY
    ).select(
        *played_fixtures.columns,
        goals[0].alias("log_home_goals"),
        goals[1].alias("log_away_goals"),
        status.alias("status"),
    )


def find_collection_gaps(played_fixtures: DataFrame, lineups: DataFrame) -> DataFrame:
    """Return the played matches that have no lineup data for one or both sides.

    `lineups` holds a `players` count by season, match date, team and opponent.
    """
    matches = (
        played_fixtures.select("season", "match_date", "home", "away")
        .distinct()
        .dropna()
    )
    join_keys = matches.columns
    lineups = lineups.groupBy("season", "match_date", "team", "opponent").agg(
        F.sum("players").alias("players")
    )
    for side, other_side in OTHER_SIDE.items():
        renames = {"team": side, "opponent": other_side, "players": f"{side}_players"}
        matches = matches.join(lineups.withColumnsRenamed(renames), join_keys, "left")
    return matches.fillna(0).where(least("home_players", "away_players") == 0)


def reconcile_totals(master: DataFrame, appearances: DataFrame) -> DataFrame:
    """Compare season-table minutes and goals with match totals, per club and normalized name.

    Pre-aggregating lets name normalization run once per spelling instead of once per match.
    """
    metric_cols = ["table_minutes", "table_goals", "match_minutes", "match_goals"]
    sums = [F.sum(name).alias(name) for name in ("table_rows", "matches", *metric_cols)]
    group_keys = ["season", "team", "name"]
    season_stats = master.select("season", "squad", "player", lit(1), "minutes", "gls")
    match_stats = appearances.select(
        "season", "team", "player_name", lit(1), "minutes", "goals"
    )
    combined = union_all(
        [
            season_stats.toDF(
                *group_keys, "table_rows", "table_minutes", "table_goals"
            ),
            match_stats.toDF(*group_keys, "matches", "match_minutes", "match_goals"),
        ]
    )
    raw_name_totals = combined.dropna(subset=group_keys).groupBy(*group_keys).agg(*sums)
    player_totals = (
        raw_name_totals.withColumn("name", normalize_name(col("name")))
        .groupBy(*group_keys)
        .agg(*sums)
    )

    def totals_match(metric: str) -> Column:
        return col(f"table_{metric}").eqNullSafe(col(f"match_{metric}"))

    status = (
        when(col("matches").isNull(), "no_matches")
        .when(col("table_rows").isNull(), "no_table_row")
        .when(totals_match("minutes") & totals_match("goals"), "agrees")
        .otherwise("differs")
    )
    return player_totals.select(*group_keys, *metric_cols, status.alias("status"))


def compute_name_coverage(
    master: DataFrame, fixtures: DataFrame, meetings: DataFrame, squads: DataFrame
) -> DataFrame:
    """Count occurrences of each club name per season in every source used in feature joins."""
    occurrences = union_all(
        [
            master.select(
                "season", col("squad").alias("team"), lit("player_rows").alias("source")
            ),
            unpivot_sides(fixtures).select(
                "season",
                col("squad").alias("team"),
                concat("side", lit("_fixtures")).alias("source"),
            ),
            meetings.select(
                "season",
                explode(array_distinct(array("team", "opponent"))).alias("team"),
                lit("meetings").alias("source"),
            ),
        ]
    )
    sources = ("player_rows", "home_fixtures", "away_fixtures", "meetings")
    counts = (
        occurrences.where(col("team").isNotNull())
        .groupBy("season", "team")
        .agg(*(count_if(col("source") == name).alias(name) for name in sources))
    )
    squad_teams = squads.select("team", lit(True).alias("listed")).distinct()
    return lookup(counts, squad_teams, ["team"]).select(
        *counts.columns,
        col("listed").isNotNull().alias("in_squads"),
        (least(*sources) > 0).alias("covered"),
    )


def _find_rejected_cells(
    table_name: str,
    df: DataFrame,
    columns: Sequence[str],
    is_valid: Callable[[Column], Column],
) -> DataFrame:
    raw_value = col("raw_value")
    return (
        df.unpivot([], columns, "column_name", "raw_value")
        .where(raw_value.isNotNull() & ~is_valid(raw_value))
        .select(lit(table_name).alias("table_name"), "column_name", "raw_value")
    )
