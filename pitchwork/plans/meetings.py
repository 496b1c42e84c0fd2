"""Merge the clubs' match logs into a deduplicated history with one row per meeting.

A meeting is keyed by date and unordered pair of club names, so both clubs' reports share a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    substring,
    when,
)

from pitchwork.functions.arrays import get_cell_by_name
from pitchwork.functions.football import RESULTS, club_pair, invert_result
from pitchwork.functions.naming import base_name, parse_log_file_name
from pitchwork.functions.parsing import to_date, to_number
from pitchwork.operators.columns import with_computed
from pitchwork.operators.picking import first_per_key
from pitchwork.sources import csv_files

PAIR = ("team_a", "team_b")
MEETING_KEY = (*PAIR, "match_date")
MEETING_COLUMNS = (
    "team",
    "opponent",
    "match_date",
    "season",
    "competition",
    "result",
    "goals_for",
    "goals_against",
)

# Maps each column name to its header in a match-log file.
LOG_FILE_HEADERS = {
    "match_date": "Date",
    "competition": "Competition",
    "opponent": "Opponent",
    "result": "Result",
    "goals_for": "Goals_For",
    "goals_against": "Goals_Against",
}

REPORT_ORDER = ("season", "path", "line_no")
# Including the club names lets Spark split a skewed date across several range partitions.
STORAGE_SORT_ORDER = ("season", "match_date", "team", "opponent")
MISNAMED_FILE = "misnamed file"


def is_log_file(path: Column) -> Column:
    """Return whether a landed file is in a match-log directory."""
    return path.contains("/h2h/")


def extract_log_lines(parsed_files: DataFrame) -> DataFrame:
    """Extract log lines from landed match-log files. Missing columns are null."""
    return csv_files.records(parsed_files).select(
        "path",
        col("row_no").alias("line_no"),
        *(
            get_cell_by_name(col("columns"), col("cells"), header).alias(name)
            for name, header in LOG_FILE_HEADERS.items()
        ),
    )


def with_pair_key(meetings: DataFrame) -> DataFrame:
    """Add the `PAIR` columns, an order-independent key for the two clubs."""
    return meetings.withColumns(club_pair("team", "opponent"))


def reports(log_lines: DataFrame) -> DataFrame:
    """Parse valid log lines into typed meeting reports, with club and season from the file name."""
    team, season = parse_log_file_name(col("path"))
    result = col("result")
    lines_with_opponent = log_lines.where(col("opponent").isNotNull())
    # Club and season share most subexpressions, which Spark only reuses within a projection.
    lines_with_team = lines_with_opponent.withColumns({"team": team, "season": season})
    parsed_lines = with_computed(
        lines_with_team,
        team=col("team"),
        season=col("season"),
        match_date=to_date(col("match_date")),
    )
    return with_pair_key(
        parsed_lines.dropna(subset=["team", "match_date"])
    ).withColumns(
        {
            "result": when(result != "", substring(result, 1, 1)),
            "goals_for": to_number(col("goals_for")),
            "goals_against": to_number(col("goals_against")),
        }
    )


def validate_log_files(log_lines: DataFrame) -> DataFrame:
    """Return one row per log file with its `unreadable_dates` count and any `problem`."""
    raw_date = col("match_date")
    team, _ = parse_log_file_name(col("path"))
    has_bad_dates = col("unreadable_dates") > 0
    problem = when(team.isNull(), MISNAMED_FILE).when(has_bad_dates, "unreadable dates")
    return (
        log_lines.groupBy("path")
        .agg(
            count(when(to_date(raw_date).isNull(), raw_date)).alias("unreadable_dates")
        )
        .withColumn("problem", problem)
    )


def first_reports(meeting_reports: DataFrame, **aggregates: Column) -> DataFrame:
    """Keep each meeting's first report, ordered by season, file and line.

    `aggregates` are computed over all of the meeting's reports.
    """
    return first_per_key(meeting_reports, MEETING_KEY, REPORT_ORDER, **aggregates)


def history(log_lines: DataFrame, **aggregates: Column) -> DataFrame:
    """Build one row per meeting from its first report, with `aggregates` over all its reports."""
    deduplicated = first_reports(reports(log_lines.drop("landed_at")), **aggregates)
    return deduplicated.select(*MEETING_COLUMNS, *aggregates)


def build_history_with_source(
    file_lines: DataFrame, page_lines: DataFrame, **aggregates: Column
) -> DataFrame:
    """Build a `history` from file and page logs, with each meeting's `file_name` and `source`.

    Pages have no directory, so reports within a season are ordered by file name before path.
    """
    file_name = base_name(col("path"))
    from_files = file_lines.withColumns({"file_name": file_name, "source": lit("file")})
    from_pages = page_lines.withColumns(
        {"path": col("file_name"), "source": lit("page")}
    )
    lines = from_files.union(from_pages.select(*from_files.columns))
    order = ["season", "file_name", "path", "line_no"]
    deduplicated = first_per_key(reports(lines), MEETING_KEY, order, **aggregates)
    return deduplicated.select(*MEETING_COLUMNS, "file_name", "source", *aggregates)


def has_distinct_clubs() -> Column:
    """Return whether the two club names differ. Clubs in different leagues can share a name."""
    return col("team") != col("opponent")


def won_by(club_column: str) -> Column:
    """Return whether the club in `club_column` won.

    Uses the result code rather than the score so that shoot-out wins count.
    """
    result = col("result")
    return ((col("team") == col(club_column)) & (result == "W")) | (
        (col("opponent") == col(club_column)) & (result == "L")
    )


def goals_by(club_column: str) -> Column:
    """Return the goals scored by the club in `club_column`."""
    is_reporting_club = col("team") == col(club_column)
    return when(is_reporting_club, col("goals_for")).otherwise(col("goals_against"))


def expand_to_both_sides(meetings: DataFrame) -> DataFrame:
    """Expand each meeting of distinct clubs into two rows, one with each club as `team`."""
    original = struct("team", "opponent", "result", "goals_for", "goals_against")
    mirrored = struct(
        col("opponent").alias("team"),
        col("team").alias("opponent"),
        invert_result(col("result")).alias("result"),
        col("goals_against").alias("goals_for"),
        col("goals_for").alias("goals_against"),
    )
    return meetings.where(has_distinct_clubs()).select(
        "match_date", inline(array(original, mirrored))
    )


def changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `incoming` meetings that are not in `existing` or fill in a missing result.

    The `action` column marks them as 'inserted' or 'updated' respectively.
    """
    existing_keys = with_pair_key(existing).select(
        *MEETING_KEY, col("result").isNull().alias("is_open")
    )
    has_new_result = col("is_open") & col("result").isNotNull()
    action = when(col("is_open").isNull(), "inserted").when(has_new_result, "updated")
    return (
        with_pair_key(incoming)
        .join(existing_keys, list(MEETING_KEY), "left")
        .select(*PAIR, *MEETING_COLUMNS, action.alias("action"))
        .dropna(subset=["action"])
    )


def apply_changes(existing: DataFrame, upserts: DataFrame) -> DataFrame:
    """Upsert the output of `changes` into `existing`. Unchanged rows get the `action` 'kept'."""
    unchanged = with_pair_key(existing).join(upserts, list(MEETING_KEY), "left_anti")
    return upserts.select(*MEETING_COLUMNS, "action").union(
        unchanged.select(*MEETING_COLUMNS, lit("kept"))
    )


def find_conflicts(log_lines: DataFrame) -> DataFrame:
    """Return the meetings whose reports disagree on the result or on either side's goals."""
    result = when(col("result").isin(*RESULTS), col("result"))
    normalized_reports = (
        reports(log_lines)
        .where(has_distinct_clubs())
        .select(
            *MEETING_KEY,
            "path",
            "line_no",
            when(col("team") == col("team_a"), result)
            .otherwise(invert_result(result))
            .alias("result"),
            goals_by("team_a").alias("goals_a"),
            goals_by("team_b").alias("goals_b"),
        )
        .distinct()
    )

    def has_conflict(column: Column | str) -> Column:
        return ~F.min(column).eqNullSafe(F.max(column))

    return (
        normalized_reports.groupBy(*MEETING_KEY)
        .agg(
            count("*").alias("reports"),
            has_conflict(F.ascii("result")).alias("result_conflict"),
            (has_conflict("goals_a") | has_conflict("goals_b")).alias("goals_conflict"),
        )
        .where(col("result_conflict") | col("goals_conflict"))
    )


def pair_records(meetings: DataFrame) -> DataFrame:
    """Aggregate the all-time head-to-head record for each pair of distinct clubs that has met."""
    result = col("result")
    return (
        with_pair_key(meetings.where(has_distinct_clubs()))
        .groupBy(*PAIR)
        .agg(
            count("*").alias("meetings"),
            count_if(won_by("team_a")).alias("wins_a"),
            count_if(won_by("team_b")).alias("wins_b"),
            count_if(result == "D").alias("draws"),
            F.max(when(result.isin(*RESULTS), col("match_date"))).alias(
                "last_result_date"
            ),
        )
    )
