"""Test that restarted, repeated and incremental runs match a single uninterrupted run."""

import logging
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pitchwork.errors import WriteError
from pitchwork.jobs import clubs, collection, pages, seasons, upserts
from pitchwork.sources.folders import Location
from pitchwork.sources.warehouse import Warehouse
from pitchwork.streaming import fetches, files, results
from tests.brute_force import links as slow_links
from tests.support import (
    assert_same_rows,
    job_name,
    append_raw_rows,
    records,
    to_tuples,
)

# Maps each incremental job to its raw input tables and the last table it writes.
INCREMENTAL_JOBS = {
    upserts.fixtures_upsert: (["fixture_rows"], "fixtures_current"),
    upserts.gameweek_history_upsert: (["api_histories"], "gameweeks_current"),
    files.stream_landed_files: (["landed_files"], "file_ledger"),
    results.stream_h2h_meetings: (["match_logs"], "live_meetings"),
    results.stream_pair_records: (["match_logs"], "live_pair_records"),
    results.stream_team_week_totals: (["player_matches"], "live_week_totals"),
    fetches.stream_gameweek_totals: (["api_histories"], "live_player_totals"),
    fetches.stream_fetch_health: (
        ["api_histories", "api_snapshots"],
        "live_fetch_health",
    ),
    fetches.stream_search_to_match_page: (
        ["search_pages", "match_pages"],
        "live_search_answers",
    ),
}

# Maps each job that merges by key to the maximum rows it may write for one new row per raw table.
MERGE_JOBS = {
    job: 12 for job in INCREMENTAL_JOBS if job is not files.stream_landed_files
}
MERGE_JOBS[upserts.gameweek_history_upsert] = 40


def list_parquet_files(folder):
    return set(Path(folder).rglob("*.parquet"))


@pytest.fixture(scope="module")
def small(samples):
    return str(samples / "sf0.001")


@pytest.fixture(scope="module")
def stop_at():
    """Simulate a crash by failing a table's next manifest write, after its data is written."""
    tables_to_fail = set()
    original_create_text = Location.create_text

    def create_or_fail(file, text):
        table_path = file.path.partition("/_manifests/")[0]
        if table_path in tables_to_fail:
            tables_to_fail.remove(table_path)
            raise OSError("stopped for the test")
        original_create_text(file, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "create_text", create_or_fail)
        yield tables_to_fail.add


@pytest.fixture(scope="module")
def fed_in_pieces(request, spark, small, stop_at, tmp_path_factory):
    """Run each selected job incrementally, with a simulated crash, and as a full load.

    Yields a future per job holding the incremental result, the full-load result and the number
    of rows written after adding one more row to each input table.
    """

    def run_scenario(job, folder):
        (input_tables, last_table), data_dir, out_dir = (
            INCREMENTAL_JOBS[job],
            str(folder),
            str(folder / "out"),
        )
        rows_by_table = {
            name: pq.read_table(f"{small}/{name}.parquet").to_pylist()
            for name in input_tables
        }
        for name, rows in rows_by_table.items():
            append_raw_rows(folder, name, rows[1::2])
        job(spark, data_dir, out_dir)
        for name, rows in rows_by_table.items():
            append_raw_rows(folder, name, rows[2::2])
        stop_at(f"{out_dir}/{last_table}")
        with pytest.raises((WriteError, StreamingQueryException)):
            job(spark, data_dir, out_dir)
        assert not Warehouse(spark, out_dir).table(last_table).read().isEmpty()
        job(spark, data_dir, out_dir)
        for name, rows in rows_by_table.items():
            append_raw_rows(folder, name, rows[:1])
        files_before = list_parquet_files(out_dir)
        job(spark, data_dir, out_dir)
        rows_written = sum(
            pq.read_metadata(file).num_rows
            for file in list_parquet_files(out_dir) - files_before
        )
        return (
            job(spark, data_dir, out_dir).toArrow(),
            job(spark, small).toArrow(),
            rows_written,
        )

    selected_jobs = dict.fromkeys(
        item.callspec.params["job"]
        for item in request.session.items
        if "fed_in_pieces" in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(run_scenario, job, tmp_path_factory.mktemp("fed"))
            for job in selected_jobs
        }


@pytest.mark.parametrize("job", list(INCREMENTAL_JOBS), ids=job_name)
def test_incremental_load_matches_full_load_after_crash_and_rerun(job, fed_in_pieces):
    incremental_result, full_load_result, _ = fed_in_pieces[job].result()
    assert_same_rows(incremental_result, full_load_result)


@pytest.mark.parametrize("job", list(MERGE_JOBS), ids=job_name)
def test_small_increment_writes_only_affected_keys(job, fed_in_pieces):
    *_, rows_written = fed_in_pieces[job].result()
    assert rows_written <= MERGE_JOBS[job]


@pytest.mark.parametrize(
    "stream",
    [results.stream_team_week_totals, fetches.stream_fetch_health],
    ids=job_name,
)
def test_multiple_micro_batches_match_a_single_batch(spark, small, tmp_path, stream):
    input_tables, last_table = INCREMENTAL_JOBS[stream]
    for name in input_tables:
        rows = pq.read_table(f"{small}/{name}.parquet").to_pylist()
        for quarter in (3, 0, 2, 1):
            append_raw_rows(
                tmp_path,
                name,
                rows[len(rows) * quarter // 4 : len(rows) * (quarter + 1) // 4],
            )
    out_dir = str(tmp_path / "out")
    assert_same_rows(
        stream(spark, str(tmp_path), out_dir, files_per_batch=1), stream(spark, small)
    )
    assert Warehouse(spark, out_dir).table(last_table).version == 4


@pytest.mark.parametrize(
    ("build", "merge"),
    [
        (clubs.h2h_master, upserts.h2h_merge_new_files),
        (seasons.player_season_master, upserts.season_master_upsert),
    ],
    ids=job_name,
)
def test_merge_is_atomic_and_idempotent(
    spark, data_dir, stop_at, tmp_path, build, merge
):
    initial_df = build(spark, data_dir, str(tmp_path))
    stop_at(f"{tmp_path}/{build.__name__}")
    with pytest.raises(WriteError):
        merge(spark, data_dir, str(tmp_path))
    stored_df = Warehouse(spark, str(tmp_path)).table(build.__name__).read()
    assert_same_rows(stored_df.select(*initial_df.columns), initial_df)
    merged_rows = to_tuples(merge(spark, data_dir, str(tmp_path)))
    assert {row[-1] for row in merged_rows} == {"kept", "updated", "inserted"}
    assert_same_rows(
        merge(spark, data_dir, str(tmp_path)),
        [(*row[:-1], "kept") for row in merged_rows],
    )


def test_match_links_are_isolated_by_season(spark, data_dir, duck, tmp_path):
    assert collection.match_link_by_teams(
        spark, data_dir, str(tmp_path), "2025-2026"
    ).count()
    assert_same_rows(
        collection.match_link_by_teams(spark, data_dir, str(tmp_path)),
        slow_links.match_link_by_teams(data_dir, duck),
    )


def test_player_batches_resume_after_a_failed_write(spark, small, stop_at, tmp_path):
    def run_batch(out_dir, batch_size):
        rows = records(collection.player_work_batch(spark, small, out_dir, batch_size))
        return [
            row.player_id for row in sorted(rows, key=lambda row: row.batch_position)
        ]

    first_batch = run_batch(str(tmp_path), 4)
    stop_at(f"{tmp_path}/collected_players")
    with pytest.raises(WriteError):
        run_batch(str(tmp_path), 4)
    assert first_batch + run_batch(str(tmp_path), 4) == run_batch(None, 8)
    assert (
        Warehouse(spark, str(tmp_path))
        .table("player_search_links")
        .notes["rows_written"]
        == 0
    )


@pytest.mark.parametrize(
    ("collect", "table"),
    [
        (pages.match_log_pages_extract, "page_match_logs"),
        (collection.match_link_by_teams, "match_links"),
    ],
)
def test_rerun_does_not_rewrite_processed_rows(
    spark, data_dir, tmp_path, collect, table
):
    first_result = to_tuples(collect(spark, data_dir, str(tmp_path)))
    assert_same_rows(collect(spark, data_dir, str(tmp_path)), first_result)
    assert (
        first_result
        and Warehouse(spark, str(tmp_path)).table(table).notes["rows_written"] == 0
    )


def test_files_on_disk_are_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "raw" / "1"
    out_dir = str(tmp_path / "out")
    landing_dir.mkdir(parents=True)
    (landing_dir / "first.csv").write_text("a,b\n1,2\n")
    files.stream_landed_files(spark, str(tmp_path), out_dir)
    (landing_dir / "second.csv").write_text("a\n1,2\n")
    assert_same_rows(
        files.stream_landed_files(spark, str(tmp_path), out_dir).drop("modified_at"),
        [("raw/1/first.csv", "loaded", 1, 2), ("raw/1/second.csv", "unreadable", 0, 0)],
    )
    assert Warehouse(spark, out_dir).table("landed_cells").read().count() == 2
