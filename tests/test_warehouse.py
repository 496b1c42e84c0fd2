"""Stored tables change whole or not at all."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, desc

from pitchwork.errors import MissingInputError, PitchworkError, WriteError
from pitchwork.jobs.stored import stored_compaction, stored_leftovers
from pitchwork.operators.merging import register_new_records
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import create_scratch_folder
from pitchwork.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_df

SCHEMA = "season string, n int, note string"
ROWS = [("2024/25", 1, None), ("007", 2, None), ("", 3, None), ("a=b *?", 4, None)]


@pytest.fixture
def reopen(spark, tmp_path):
    """The table as a new run finds it."""
    return lambda: Warehouse(spark, str(tmp_path)).table("t")


def test_partition_values_and_column_order_survive(spark, reopen):
    reopen().replace(
        make_df(spark, SCHEMA, ROWS), ["season"], counts={"total": F.sum("n")}
    )
    assert_same_rows(reopen().read(), ROWS)
    assert_same_rows(reopen().read(["", "2024/25", "absent"]), [ROWS[0], ROWS[2]])
    assert reopen().read(["absent"]).dtypes == reopen().read().dtypes
    assert reopen().notes == {"rows_written": 4, "total": 10}


def test_failed_write_leaves_the_last_table_and_no_files(spark, reopen, tmp_path):
    rows = make_df(spark, SCHEMA, ROWS)
    reopen().replace(rows)
    before = set(tmp_path.rglob("*"))
    with pytest.raises(WriteError, match="could not write t"):
        reopen().replace(rows.repartition(2).where(assert_true(col("n") < 3).isNull()))
    assert_same_rows(reopen().read(), ROWS)
    after = {
        path for path in tmp_path.rglob("*.parquet") if "_temporary" not in path.parts
    }
    assert after <= before


def test_no_rows_means_no_write(spark, reopen):
    rows = make_df(spark, SCHEMA, ROWS)
    assert reopen().replace(rows.limit(0)).dtypes == rows.dtypes
    assert not reopen().exists()
    reopen().replace(rows)
    reopen().replace(rows.limit(0))
    assert_same_rows(reopen().read(), ROWS)


def test_empty_columns_stay_out_of_the_files(spark, reopen):
    reopen().replace(
        make_df(spark, SCHEMA, ROWS), ["season"], omit_if_empty=["n", "note"]
    )
    assert reopen().written_columns("007") == ["n"]
    assert_same_rows(reopen().read(), ROWS)


def test_other_partitions_keep_their_files(spark, reopen):
    reopen().replace(make_df(spark, SCHEMA, ROWS), ["season"])
    files = reopen().read(["2024/25"]).inputFiles()
    reopen().replace_partitions(
        make_df(spark, SCHEMA, [("007", 9, "new")]), "season", ["007", ""]
    )
    assert_same_rows(reopen().read(), [ROWS[0], ROWS[3], ("007", 9, "new")])
    assert reopen().read(["2024/25"]).inputFiles() == files


def test_another_partitioning_is_refused(spark, reopen):
    reopen().replace(make_df(spark, SCHEMA, ROWS), ["season"])
    with pytest.raises(WriteError, match="is partitioned by"):
        reopen().replace_partitions(make_df(spark, SCHEMA, ROWS), "n", [1])


def test_files_hold_the_rows_in_order_and_counted_columns_stay_out(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = (
        session.range(500)
        .repartition(3)
        .selectExpr("id % 2 AS half", "id", "1 AS weight")
    )
    table = Warehouse(session, str(tmp_path)).table("t")
    counts = {"weight": F.sum("weight")}
    table.replace(
        rows, ["half"], order_by=[desc("id")], counts=counts, only_counted=["weight"]
    )
    files = [
        pq.ParquetFile(path).read() for path in sorted(tmp_path.rglob("*.parquet"))
    ]
    assert len(files) > 2 and table.notes == {"rows_written": 500, "weight": 500}
    in_order = [*range(498, -1, -2), *range(499, 0, -2)]
    assert [row for file in files for row in file.to_pylist()] == [
        {"id": n} for n in in_order
    ]


def test_a_run_removes_only_its_own_outdated_writes(spark, reopen, tmp_path):
    rows = make_df(spark, SCHEMA, ROWS)
    reopen().replace(rows)
    (from_earlier_run,) = tmp_path.glob("t/load-id=*")
    table = reopen()
    versions = [table.replace(rows) for _ in range(3)]
    assert_same_rows(versions[1], ROWS)
    leftovers = [
        row.path for row in stored_leftovers(spark, str(tmp_path), "t").collect()
    ]
    assert len(leftovers) == 2 and str(from_earlier_run) in leftovers


def test_replayed_batch_is_appended_once(spark, reopen):
    for batch_no in (0, 0, 1):
        reopen().put_batch(make_df(spark, SCHEMA, [ROWS[batch_no]]), batch_no)
    assert_same_rows(reopen().read(), [(*ROWS[0], 0), (*ROWS[1], 1)])


def test_changes_replace_their_keys_until_they_are_compacted(spark, reopen, tmp_path):
    def put(rows, removed=()):
        gone = make_df(spark, "season string", [(season,) for season in removed])
        reopen().put_changes(make_df(spark, SCHEMA, rows), ["season"], gone)

    put(ROWS)
    put(
        [("007", 5, "first"), ("007", 6, "second"), ("new", 7, None)],
        removed=["", "007"],
    )
    put([("new", 8, None)])
    expected = [
        ROWS[0],
        ROWS[3],
        ("007", 5, "first"),
        ("007", 6, "second"),
        ("new", 8, None),
    ]
    assert_same_rows(reopen().read(), expected)
    assert reopen().notes["rows_written"] == 1 and not reopen().leftovers()
    with pytest.raises(WriteError, match="compact it"):
        reopen().append(make_df(spark, SCHEMA, ROWS))
    stored_compaction(spark, str(tmp_path), "t")
    assert_same_rows(reopen().read(), expected)
    assert len(reopen().leftovers()) >= 3


def test_an_export_keeps_its_path_and_the_one_before_it(spark, tmp_path):
    paths = {
        Warehouse(spark, str(tmp_path)).export_csv("e", spark.range(n, n + 1))
        for n in (1, 2)
    }
    assert paths == {f"{tmp_path}/exports/e"}
    assert_same_rows(spark.read.csv(paths.pop(), header=True), [("2",)])
    assert len(list(tmp_path.glob("exports/_earlier/e-*"))) == 1


def test_deliveries_stay_new_until_their_table_is_written(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    table = warehouse.table("t")
    ledger = warehouse.table("ledger")

    def claimed(*ids):
        return register_new_records(
            make_df(spark, "id int", [(one,) for one in ids]), ledger, table
        )

    assert_same_rows(table.append(claimed(1, 1, 2)), [(1,), (2,)])
    assert_same_rows(claimed(2, 3, 4), [(3,), (4,)])
    assert_same_rows(table.append(claimed(2, 3)), [(3,)])
    assert_same_rows(claimed(1, 3, 4), [(4,)])
    table.put_changes(claimed(4), ["id"])
    claimed(5)
    table.compact()
    assert_same_rows(claimed(4, 5), [(5,)])


def test_second_writer_is_refused(spark, reopen):
    one, other = reopen(), reopen()
    one.replace(make_df(spark, SCHEMA, ROWS))
    with pytest.raises(WriteError, match="could not publish"):
        other.replace(make_df(spark, SCHEMA, ROWS[:1]))
    assert_same_rows(reopen().read(), ROWS)


def test_missing_inputs_are_named(spark, reopen, tmp_path):
    with pytest.raises(MissingInputError, match="the table t is missing"):
        reopen().read()
    with pytest.raises(MissingInputError, match="the raw table squads is missing"):
        RawTables(spark, str(tmp_path)).read("squads")


def test_scratch_lies_in_the_shared_folder(spark):
    folder = create_scratch_folder(spark, "step")
    shared = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert Path(folder.path).parent == Path(shared)


def test_cluster_without_a_shared_folder_is_refused():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(PitchworkError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "step")
