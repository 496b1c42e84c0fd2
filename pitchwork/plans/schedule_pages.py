"""Extract fixture lists and club match logs from saved pages.

Each `extract_*_tables` function reads one table per page and records any `problem`. A companion
function explodes the latest valid table for each schedule or log into rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, transform, when

from pitchwork.functions.arrays import cell_map, get_cell_by_name, named_cells
from pitchwork.functions.headers import has_headers, make_names_unique
from pitchwork.functions.markup_patterns import with_attribute, with_class
from pitchwork.functions.naming import log_file_name
from pitchwork.operators.columns import with_computed
from pitchwork.plans import fixtures
from pitchwork.plans.page_tables import (
    explode_body_rows,
    cells_by_header,
    read_first_table,
    get_latest_valid_tables,
)

# Maps each output column to its source header. 'xG.1' is the second column named 'xG'.
SCHEDULE_HEADERS = {
    "wk": "Wk",
    "match_date": "Date",
    "home": "Home",
    "score": "Score",
    "away": "Away",
}
FIXTURE_HEADERS = {**SCHEDULE_HEADERS, "home_xg": "xG", "away_xg": "xG.1"}
LOG_HEADERS = {
    "match_date": "Date",
    "competition": "Comp",
    "opponent": "Opponent",
    "result": "Result",
    "goals_for": "GF",
    "goals_against": "GA",
}

_MAIN_TABLE_SELECTOR = with_class("stats_table", name="table")
_FULL_SCHEDULE_SELECTOR = with_attribute("id", "sched_all", name="table")


def extract_fixture_tables(pages: DataFrame) -> DataFrame:
    """Extract each schedule page's main table, requiring all fixture headers, including both xG."""
    return read_first_table(
        pages.where(col("page_type") == "schedule"),
        _MAIN_TABLE_SELECTOR,
        lambda names: has_headers(make_names_unique(names), FIXTURE_HEADERS.values()),
    )


def extract_raw_fixtures(tables: DataFrame) -> DataFrame:
    """Explode `extract_fixture_tables` output into raw string rows, keyed by page and `row_no`.

    The page's fetch time is used as `scraped_at`.
    """
    latest_tables = with_computed(
        get_latest_valid_tables(tables, fixtures.SCHEDULE_KEY),
        names=make_names_unique(col("names")),
    )
    return explode_body_rows(latest_tables).select(
        *("page_id", "row_no", *fixtures.SCHEDULE_KEY),
        col("fetched_at").alias("scraped_at"),
        *cells_by_header(FIXTURE_HEADERS),
    )


def parse_fixture_tables(tables: DataFrame) -> DataFrame:
    """Parse `extract_fixture_tables` output; `row_no` also counts header and spacer rows."""
    parsed = fixtures.parse_fixtures(extract_raw_fixtures(tables))
    return parsed.select("page_id", "row_no", *fixtures.FIXTURE_COLUMNS)


def extract_schedule_tables(pages: DataFrame) -> DataFrame:
    """Extract each schedule page's full schedule table, requiring only a date column."""
    return read_first_table(
        pages.where(col("page_type") == "schedule"),
        _FULL_SCHEDULE_SELECTOR,
        lambda names: has_headers(names, ["Date"]),
    )


def extract_raw_schedules(tables: DataFrame) -> DataFrame:
    """Return the dated rows from `extract_schedule_tables` as raw strings.

    Unmapped columns are collected in `other_columns`.
    """
    other_names = transform(
        make_names_unique(col("names")),
        lambda name: when(~name.isin(*SCHEDULE_HEADERS.values()), name),
    )
    latest_tables = with_computed(
        get_latest_valid_tables(tables, fixtures.SCHEDULE_KEY), other_names=other_names
    )
    return explode_body_rows(latest_tables, _has_date).select(
        "page_id",
        "row_no",
        *fixtures.SCHEDULE_KEY,
        *cells_by_header(SCHEDULE_HEADERS),
        cell_map(named_cells(col("other_names"), col("cells"))).alias("other_columns"),
    )


def select_log_pages(pages: DataFrame) -> DataFrame:
    """Select the match-log pages that have a team and add each log's `file_name`."""
    return pages.where(
        (col("page_type") == "match_log") & col("team").isNotNull()
    ).withColumn("file_name", log_file_name(col("team"), col("season")))


def extract_log_tables(pages: DataFrame) -> DataFrame:
    """Extract the main table from each page returned by `select_log_pages`."""
    return read_first_table(
        pages,
        _MAIN_TABLE_SELECTOR,
        lambda names: has_headers(names, LOG_HEADERS.values()),
    )


def extract_page_log_lines(tables: DataFrame) -> DataFrame:
    """Return the `extract_log_tables` rows that have a date and an opponent, as raw strings."""
    rows = explode_body_rows(
        get_latest_valid_tables(tables, ["file_name"]),
        lambda cells: _has_date(cells)
        & get_cell_by_name(col("names"), cells, "Opponent").isNotNull(),
    )
    return rows.select(
        *("team", "season", "file_name"),
        col("row_no").alias("line_no"),
        "page_id",
        *cells_by_header(LOG_HEADERS),
    )


def _has_date(cells: Column) -> Column:
    return get_cell_by_name(col("names"), cells, "Date") != "Date"
