"""Test helpers for building small tables and comparing results."""

import math
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchwork import sql
from pitchwork.sources.raw import SCHEMAS


def at(text):
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def job_name(value):
    return getattr(value, "__name__", None)


def for_job(job):
    """Parametrize a test with `job` so that the job is started along with the others."""
    return pytest.mark.parametrize("job", [job], ids=job_name)


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_raw_rows(data_dir, name, rows):
    """Append `rows` to a raw table as a new Parquet file and return `data_dir` as a string."""
    table_dir = Path(data_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(SCHEMAS[name], rows), table_dir / f"{file_index}.parquet"
    )
    return str(data_dir)


def read_raw_rows(data_dir, name):
    return records(pq.read_table(Path(data_dir) / f"{name}.parquet"))


def run_sql_statement(duck, name):
    """Run one of the library's SQL statements in DuckDB and return an Arrow table."""
    return duck.sql(sql.build_query(name)).to_arrow_table()


def records(table):
    """Return the rows of an Arrow table or DataFrame, with columns as attributes."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def to_tuples(rows):
    if isinstance(rows, DataFrame | pa.Table):
        return [tuple(vars(row).values()) for row in records(rows)]
    return [tuple(row) for row in rows]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""
    actual, expected = (
        sorted(to_tuples(rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_is_close, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(expected), (
        actual[len(expected) :][:3],
        expected[len(actual) :][:3],
    )


def _row_sort_key(row):
    rounded = (round(value, 6) if isinstance(value, float) else value for value in row)
    return [(value is None, value) for value in rounded]


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float | int):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
