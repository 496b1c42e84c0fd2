"""Streaming ingestion of CSV files from the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_compact, array_size, col, flatten, when

from pitchwork.functions.football import zero_if_null
from pitchwork.operators.joins import without
from pitchwork.sources import csv_files
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import cached
from pitchwork.sources.warehouse import BATCH_NO, Warehouse
from pitchwork.streaming.runner import catch_up


def stream_landed_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Ingest each new file exactly once and record its status in a ledger.

    Parsed cells are appended to `landed_cells`. `file_ledger` marks each file as 'loaded',
    'unreadable' or, for non-CSV files, 'ignored'.
    """
    raw = RawTables(spark, data_dir)
    warehouse = Warehouse(spark, out_dir)
    ledger = warehouse.table("file_ledger")
    is_csv = csv_files.is_csv(col("path"))

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            warehouse.table("landed_cells").put_batch(
                csv_files.cells(batch_df), batch_no
            )
            problems_df = batch_df.where(is_csv).select(
                "path", "modified_at", "problem"
            )
            warehouse.report("unreadable_files", problems_df, batch_no)
            ledger.put_batch(_build_ledger_entries(batch_df), batch_no)

    def parse_files(files_df: DataFrame) -> DataFrame:
        return csv_files.parse(
            files_df.withColumn("content", when(is_csv, col("content")))
        )

    if raw.has_real_files():
        # Streams skip these files. Their negative batch number is reused until the ledger commits.
        unprocessed_df = raw.overlooked_files()
        if ledger.exists():
            unprocessed_df = without(unprocessed_df, ledger.read(), ["path"])
        write_batch(parse_files(unprocessed_df), -1 - ledger.version)
    catch_up(
        parse_files(raw.stream("landed_files", files_per_batch)),
        warehouse,
        ledger.name,
        write_batch,
    )
    return ledger.read().drop(BATCH_NO)


def _build_ledger_entries(files_df: DataFrame) -> DataFrame:
    status = (
        when(~csv_files.is_csv(col("path")), "ignored")
        .when(col("problem").isNotNull(), "unreadable")
        .otherwise("loaded")
    )
    cells = array_compact(flatten("records"))
    return files_df.select(
        "path",
        "modified_at",
        status.alias("status"),
        zero_if_null(array_size("records")).cast("bigint").alias("record_count"),
        zero_if_null(array_size(cells)).cast("bigint").alias("cell_count"),
    )
