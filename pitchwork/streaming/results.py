"""Streaming upserts for meetings, head-to-head records and weekly club totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from pitchwork.operators.merging import Summary, upsert
from pitchwork.plans import appearances, meetings
from pitchwork.plans.meetings import MEETING_COLUMNS, MEETING_KEY, PAIR
from pitchwork.sources.raw import RawTables
from pitchwork.sources.warehouse import Warehouse
from pitchwork.streaming.runner import catch_up


def stream_h2h_meetings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain one row per meeting, with its report count and first and last arrival times.

    Reports can arrive arbitrarily late, so they are stored in a table rather than in streaming
    state. Each micro-batch recomputes only the affected meetings.
    """
    warehouse = Warehouse(spark, out_dir)
    reports_table = warehouse.table("live_meeting_reports")
    meetings_table = warehouse.table("live_meetings")
    summary = Summary(meetings_table, MEETING_KEY, _deduplicate_meetings)

    def upsert_batch(reports: DataFrame, _: int) -> None:
        upsert(
            reports_table,
            reports,
            [*MEETING_KEY, "path", "line_no"],
            DataFrame.distinct,
            summary,
        )

    match_logs_df = RawTables(spark, data_dir).stream("match_logs", files_per_batch)
    catch_up(
        meetings.reports(match_logs_df), warehouse, meetings_table.name, upsert_batch
    )
    return meetings_table.read().drop(*PAIR)


def stream_pair_records(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain win and draw counts for each pair of clubs.

    A late report can supersede one that was already counted, so each affected pair is recomputed
    from its stored meetings.
    """
    warehouse = Warehouse(spark, out_dir)
    meetings_table = warehouse.table("live_pair_meetings")
    records_table = warehouse.table("live_pair_records")
    summary = Summary(records_table, PAIR, meetings.pair_records)

    def upsert_batch(reports: DataFrame, _: int) -> None:
        upsert(meetings_table, reports, MEETING_KEY, meetings.first_reports, summary)

    match_logs_df = RawTables(spark, data_dir).stream("match_logs", files_per_batch)
    reports_df = meetings.reports(match_logs_df).select(
        *MEETING_KEY, *meetings.REPORT_ORDER, "team", "opponent", "result"
    )
    catch_up(reports_df, warehouse, records_table.name, upsert_batch)
    return records_table.read()


def stream_team_week_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain weekly totals for each club.

    A correction may reassign an appearance to another club, so the previous club's totals for
    that week are also recomputed.
    """
    warehouse = Warehouse(spark, out_dir)
    appearances_table = warehouse.table("live_appearances")
    totals_table = warehouse.table("live_week_totals")
    summary = Summary(totals_table, ["team", "week_start"], appearances.weekly_totals)

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upsert(
            appearances_table,
            batch_df,
            appearances.APPEARANCE_KEY,
            appearances.current,
            summary,
        )

    player_matches_df = RawTables(spark, data_dir).stream(
        "player_matches", files_per_batch
    )
    updates_df = player_matches_df.select(
        *appearances.APPEARANCE_KEY,
        "team",
        *appearances.WEEKLY_STATS,
        "landed_at",
        appearances.week_start().alias("week_start"),
    )
    catch_up(updates_df, warehouse, totals_table.name, upsert_batch)
    return totals_table.read()


def _deduplicate_meetings(reports: DataFrame) -> DataFrame:
    arrival_aggs = {
        "reports": count("*"),
        "first_landed_at": F.min("landed_at"),
        "last_landed_at": F.max("landed_at"),
    }
    return meetings.first_reports(reports, **arrival_aggs).select(
        *MEETING_COLUMNS, *arrival_aggs, *PAIR
    )
