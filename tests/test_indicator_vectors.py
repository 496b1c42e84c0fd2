"""Indicator vectors are built once per club rather than once per row."""

from pyspark.sql.functions import array, spark_partition_id

from pitchwork.models import encoding
from tests.support import make_df


def test_indicator_vectors_are_joined_not_built_per_row(spark):
    schema = "squad string, position string"
    known_rows = [("A", "DEF"), ("B", "FWD"), ("C", "MID"), ("C", "DEF")]
    template = encoding.build_column_template(
        make_df(spark, schema, known_rows), ["minutes"]
    )
    df = make_df(
        spark, schema, [*known_rows, ("New", "MID"), (None, "FWD"), ("B", None)]
    )
    encoded_df = encoding.with_slots(df, template).select(
        "squad", "position", "indicator_vector"
    )

    assert {
        row[:2]: row.indicator_vector.toArray().tolist() for row in encoded_df.collect()
    } == {
        ("A", "DEF"): [0, 0, 0, 0],
        ("B", "FWD"): [1, 0, 1, 0],
        ("C", "MID"): [0, 1, 0, 1],
        ("C", "DEF"): [0, 1, 0, 0],
        ("New", "MID"): [0, 0, 0, 1],
        (None, "FWD"): [0, 0, 1, 0],
        ("B", None): [1, 0, 0, 0],
    }
    post_join_plan = (
        encoded_df._jdf.queryExecution().optimizedPlan().toString().partition("Join")[0]
    )
    assert "json" not in post_join_plan.lower()


def test_single_partition_template_builds_vectors_on_all_cores(spark, monkeypatch):
    num_cores = spark.sparkContext.defaultParallelism
    clubs = [(f"Club {n}", "MID") for n in range(50 * num_cores)]
    df = make_df(spark, "squad string, position string", clubs)
    template = encoding.build_column_template(df, ["minutes"]).coalesce(1)
    partition_id_array = array(spark_partition_id())
    monkeypatch.setattr(encoding, "_vectors_by_position", lambda *_: partition_id_array)
    encoded_rows = encoding.with_slots(df, template).collect()
    assert len({row.indicator_vector for row in encoded_rows}) == num_cores
