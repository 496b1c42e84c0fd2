"""Streaming jobs over the collectors' fetches: player totals, API health and search outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from pitchwork.operators.columns import union_all
from pitchwork.operators.merging import Summary, upsert
from pitchwork.plans import fetch_logs, game
from pitchwork.sources import api_replies
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import cached
from pitchwork.sources.warehouse import Warehouse
from pitchwork.streaming.runner import catch_up


def stream_gameweek_totals(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each player's season totals and quarantine invalid fetches.

    Each response is aggregated map-side, so only one small row per fetch is shuffled.
    """
    warehouse = Warehouse(spark, out_dir)
    totals_table = warehouse.table("live_player_totals")

    def write_batch(fetches: DataFrame, batch_no: int) -> None:
        with cached(fetches):
            warehouse.report(
                "live_history_fetches", api_replies.filter_invalid(fetches), batch_no
            )
            valid_fetches = api_replies.valid(fetches)
            updates = valid_fetches.select(
                "player_id", "fetch_id", "fetched_at", "reply.*"
            )
            upsert(totals_table, updates, ["player_id"], game.newest_per_player)

    responses = RawTables(spark, data_dir).stream("api_histories", files_per_batch)
    histories = game.parse_histories(responses, game.TOTALLED_FIELDS)
    catch_up(game.with_totals(histories), warehouse, totals_table.name, write_batch)
    return totals_table.read()


def stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain hourly counts of game API fetches by outcome.

    The streaming state holds one row of counts per source and hour.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    health_table = warehouse.table("live_fetch_health")

    def write_batch(updates: DataFrame, _: int) -> None:
        health_table.put_changes(updates, ["source", "hour_start"])

    fetches = union_all(
        raw.stream(source, files_per_batch).withColumn("source", lit(source))
        for source in ("api_snapshots", "api_histories")
    )
    catch_up(
        fetch_logs.count_hourly_outcomes(fetches),
        warehouse,
        health_table.name,
        write_batch,
        "update",
    )
    return health_table.read()


def stream_search_to_match_page(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the match pages that followed each search, including searches with no match page.

    A stream-stream outer join would need a watermark, drop late pages and delay the most recent
    searches. Instead, both event types are stored and the affected time buckets are recomputed.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    events_table = warehouse.table("live_search_events")
    answers_table = warehouse.table("live_search_answers")
    bucket_key = ["search_text", "slot"]
    summary = Summary(answers_table, bucket_key, fetch_logs.search_answers)

    def write_batch(events: DataFrame, _: int) -> None:
        upsert(
            events_table,
            events,
            [*bucket_key, "is_search", "page_id"],
            DataFrame.distinct,
            summary,
        )

    events = fetch_logs.build_search_events(
        raw.stream("search_pages", files_per_batch),
        raw.stream("match_pages", files_per_batch),
    )
    catch_up(events, warehouse, answers_table.name, write_batch)
    return answers_table.read().drop("slot")
