"""Jobs that parse saved HTML pages into tables and report invalid pages."""

from __future__ import annotations

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, explode

from pitchwork.jobs import page_stages
from pitchwork.jobs.page_stages import reported
from pitchwork.operators.columns import columns_to_map, map_to_columns
from pitchwork.operators.joins import without
from pitchwork.plans import (
    match_pages,
    page_tables,
    schedule_pages,
    search_links,
    stat_pages,
    work_lists,
)
from pitchwork.session import run_concurrently
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import materialize
from pitchwork.sources.warehouse import Warehouse

_TABLE_KEY = ("season", "table_id")


def html_table_cells(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the raw cells of the six stat tables, including hidden tables.

    The output has one row per cell position, including headers, and is partitioned by season and
    table id. Pages without HTML and missing tables are reported in `reports/html_table_cells`.
    """
    warehouse = Warehouse(spark, out_dir)
    tables = stat_pages.extract_tables(_load_table_pages(spark, data_dir))
    with reported(tables, warehouse, "html_table_cells"):
        cells = stat_pages.explode_all_cells(tables)
        return (
            warehouse.table("html_table_cells")
            .replace(cells, _TABLE_KEY)
            .drop("season")
        )


def stat_pages_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean and write each season's six stat tables and return them in long format.

    Each `stat_tables/<table id>_<season>` table has one row per player and page, and one column per
    populated stat. The result has one row per non-empty cell. Missing tables are reported in
    `reports/stat_tables`.
    """
    warehouse = Warehouse(spark, out_dir)
    tables = stat_pages.extract_tables_from_containers(
        _load_table_pages(spark, data_dir)
    )
    with reported(tables, warehouse, "stat_tables"):
        rows = materialize(
            stat_pages.extract_ranked_rows(tables).hint("rebalance", *_TABLE_KEY),
            _TABLE_KEY,
        )

    def write_stat_table(season: str | None, table_id: str, columns: list[str]) -> None:
        partition_df = rows.where(
            col("season").eqNullSafe(season) & (col("table_id") == table_id)
        )
        table = warehouse.table(
            f"stat_tables/{table_id}_{quote(season or '', safe='')}"
        )
        table.replace(
            map_to_columns(
                partition_df.select("page_id", "row_no", "stats"), "stats", columns
            )
        )

    table_specs = stat_pages.find_populated_columns(rows).collect()
    run_concurrently(spark, *(partial(write_stat_table, *spec) for spec in table_specs))
    return stat_pages.explode_ranked_cells(rows.fillna("", "season"))


def stat_pages_extract_joined_headers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the player cells of four stat tables, flattening two-level headers into column names.

    This disambiguates columns that share a name, such as total goals and goals per 90 minutes.
    Missing containers, tables and player columns are reported in `reports/stat_tables_joined`.
    """
    warehouse = Warehouse(spark, out_dir)
    tables = stat_pages.with_flattened_headers(
        stat_pages.extract_tables_from_containers(
            _load_table_pages(spark, data_dir),
            stat_pages.ATTACKING_TABLE_IDS,
            trust_comment=True,
        )
    )
    with reported(tables, warehouse, "stat_tables_joined"):
        cells = stat_pages.extract_player_cells(tables)
        return warehouse.table("stat_tables_joined").replace(cells, _TABLE_KEY)


def stat_pages_harvest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a wide table of numeric player stats from the pages and return it in long format.

    Each row of a page's standard table is merged with the player's rows in its other tables. The
    `page_players` table has one column per stat; the result has one row per value.
    """
    warehouse = Warehouse(spark, out_dir)
    tables = stat_pages.extract_tables(_load_table_pages(spark, data_dir))
    with reported(tables, warehouse, "page_players"):
        players = materialize(stat_pages.merge_player_tables(tables))
    stored_df = warehouse.table("page_players").replace(
        map_to_columns(players, "figures"), ["season"]
    )
    return columns_to_map(stored_df, "figures", "double").select(
        *("page_id", "season", "row_no", "player", "squad"),
        explode("figures").alias("column_name", "value"),
    )


def stat_pages_master(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the player master for downstream stages directly from the latest saved pages.

    Overwrites the `player_season_master` table using the same schema.
    """
    return page_stages.store_player_master(
        _load_table_pages(spark, data_dir), Warehouse(spark, out_dir)
    )


def schedule_pages_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a typed fixture table directly from the schedule pages.

    Uses the latest page with scores and expected goals for each league and season. Writes
    `page_fixtures` and reports invalid pages in `reports/page_fixtures`.
    """
    warehouse = Warehouse(spark, out_dir)
    tables = schedule_pages.extract_fixture_tables(_load_table_pages(spark, data_dir))
    with reported(tables, warehouse, "page_fixtures"):
        return warehouse.table("page_fixtures").replace(
            schedule_pages.parse_fixture_tables(tables),
            order_by=["season", asc_nulls_last("wk"), "page_id", "row_no"],
        )


def schedule_pages_harvest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each season's raw schedule as input for the match page scraper.

    Values are not parsed, so fixtures with dates such as 'TBC' are kept. The `page_schedules` table
    retains all source columns.
    """
    warehouse = Warehouse(spark, out_dir)
    tables = schedule_pages.extract_schedule_tables(_load_table_pages(spark, data_dir))
    with reported(tables, warehouse, "page_schedules"):
        raw_schedules = materialize(schedule_pages.extract_raw_schedules(tables))
    stored_df = warehouse.table("page_schedules").replace(
        map_to_columns(raw_schedules, "other_columns"), ["season"]
    )
    return stored_df.select(*raw_schedules.drop("other_columns").columns)


def match_log_pages_extract(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append match logs not yet in `saved_files` or the output table, and return all stored logs.

    Each log comes from the latest valid page for a club and season, and is never overwritten. The
    `page_match_logs` table is partitioned by season and sorted by club.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    logs_table = warehouse.table("page_match_logs")
    pages = schedule_pages.select_log_pages(raw.read("table_pages"))
    pending_pages = work_lists.filter_unsaved(pages, raw.read("saved_files"), "h2h")
    if logs_table.exists():
        pending_pages = without(pending_pages, logs_table.read(), ["file_name"])
    tables = schedule_pages.extract_log_tables(pending_pages)
    with reported(tables, warehouse, "page_match_logs"):
        logs_table.append(
            schedule_pages.extract_page_log_lines(tables),
            ["season"],
            order_by=["team", "line_no"],
        )
    return logs_table.read().drop("team", "season")


def match_formations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract both starting formations from each match page.

    Returns one row per fetched page, with 'N/A' for missing formations.
    """
    return match_pages.extract_formations(
        RawTables(spark, data_dir).read("match_pages")
    )


def match_pages_harvest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write player stats from the match pages, sorted by match for fast lookups.

    Uses the latest page with player data for each match. The output table is `page_match_players`.
    """
    players = match_pages.extract_player_stats(
        RawTables(spark, data_dir).read("match_pages")
    )
    table = Warehouse(spark, out_dir).table("page_match_players")
    return table.replace(players, order_by=[*match_pages.MATCH_KEY, "player_no"])


def player_heatmap_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's average pitch position in each match.

    Returns one row per player in `match_pages_harvest`, with a null centre if there is no heat map.
    """
    return match_pages.compute_heatmap_centres(
        RawTables(spark, data_dir).read("match_pages")
    )


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the URL and text of every link on the search pages.

    These are the candidates for the link resolution jobs. Links are numbered in document order.
    """
    return search_links.extract_links(RawTables(spark, data_dir).read("search_pages"))


def page_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pages' HTML comments to help locate commented-out tables.

    Returns one row per comment in `table_pages`, with the number of tables it contains.
    """
    return page_tables.comments(_load_table_pages(spark, data_dir))


def _load_table_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return RawTables(spark, data_dir).read("table_pages")
