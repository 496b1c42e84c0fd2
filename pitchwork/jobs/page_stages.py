"""Stages that build the three master tables from saved pages and match log folders.

They write the same tables as their counterparts in `stages`, so downstream stages work with either.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, when

from pitchwork.functions.naming import base_name, parse_log_file_name
from pitchwork.jobs import stages
from pitchwork.operators.joins import without
from pitchwork.operators.numbering import number_rows
from pitchwork.plans import meetings, schedule_pages, stat_pages
from pitchwork.sources import csv_files
from pitchwork.sources.raw import create_empty_table
from pitchwork.sources.scratch import cached
from pitchwork.sources.warehouse import Warehouse


@contextmanager
def reported(tables: DataFrame, warehouse: Warehouse, name: str) -> Iterator[None]:
    """Cache all parsed `tables` for the duration of the block and report the invalid ones."""
    key_columns = [
        column
        for column in ("page_id", "season", "table_id")
        if column in tables.columns
    ]
    with cached(tables):
        warehouse.report(name, tables.select(*key_columns, "problem"))
        yield


def store_player_master(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the player master from the latest stat tables for each league and season."""
    tables = stat_pages.extract_tables(pages)
    with reported(tables, warehouse, "master_pages"):
        stat_rows = stat_pages.to_stat_rows(tables)
    return stages.store_player_master(stat_rows, warehouse)


def store_fixture_master(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the fixture master from the latest valid schedule for each league and season."""
    tables = schedule_pages.extract_fixture_tables(pages)
    with reported(tables, warehouse, "page_fixtures"):
        fixture_rows = number_rows(
            schedule_pages.extract_raw_fixtures(tables), ["page_id", "row_no"], "row_id"
        )
    return stages.store_fixture_master(fixture_rows, warehouse)


def store_meeting_master(
    pages: DataFrame, warehouse: Warehouse, log_files: DataFrame | None = None
) -> DataFrame:
    """Write the meeting master from `log_files`, falling back to `pages` for missing files."""
    files = (
        create_empty_table(warehouse.spark, "landed_files")
        if log_files is None
        else log_files
    )
    path = col("path")
    file_names = files.select(base_name(path).alias("file_name"))
    fallback_pages = without(
        schedule_pages.select_log_pages(pages), file_names, ["file_name"]
    )
    tables = schedule_pages.extract_log_tables(fallback_pages)

    team, _ = parse_log_file_name(path)
    problem = when(team.isNull(), meetings.MISNAMED_FILE).otherwise(col("problem"))
    with cached(csv_files.parse(files)) as parsed_files, reported(
        tables, warehouse, "page_match_logs"
    ):
        warehouse.report(
            "log_files", parsed_files.select(path, problem.alias("problem"))
        )
        log_line_dfs = meetings.extract_log_lines(
            parsed_files
        ), schedule_pages.extract_page_log_lines(tables)
        meetings_df = meetings.build_history_with_source(
            *log_line_dfs, reports=count("*")
        )
        return stages.store_meetings(meetings_df, warehouse)
