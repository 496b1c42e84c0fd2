"""One-hot encoding, fitted once and stored as a table.

Squad cardinality grows with the data, so indicators are never pivoted into columns: the template
has one row per indicator, and each data row stores its active indicators as a sparse vector.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    from_json,
    get,
    inline,
    lit,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from pitchwork.functions.football import zero_if_null
from pitchwork.models.profiles import CATEGORIES
from pitchwork.operators.joins import lookup
from pitchwork.operators.numbering import number_rows

INDICATOR_COLUMNS = ("indicators", "indicator_vector")


def build_column_template(
    rows: DataFrame, numeric_features: Sequence[str]
) -> DataFrame:
    """Return a model's ordered inputs as (column_no, column_name, source_column, category, slot).

    Numeric features come first, then an indicator for each squad and position in `rows`, in code
    point order. The first category of each is dropped. `slot` is the zero-based category index.
    """

    def make_column(
        section: int, slot: int, source: str, category: Column | str | None
    ) -> Column:
        return struct(
            lit(section).alias("part"),
            lit(slot).alias("slot"),
            lit(source).alias("source_column"),
            lit(category).cast("string").alias("category"),
        )

    first_squad, positions = rows.agg(F.min("squad"), collect_set("position")).first()
    numeric_columns = [
        make_column(1, index, name, None) for index, name in enumerate(numeric_features)
    ]
    position_columns = [
        make_column(3, slot, "position", name)
        for slot, name in enumerate(sorted(positions))
    ]
    squads = rows.select("squad").where(col("squad") > first_squad).distinct()
    one_row = rows.sparkSession.range(1, numPartitions=1)
    columns = squads.select(
        inline(array(make_column(2, 0, "squad", col("squad"))))
    ).union(one_row.select(inline(array(*numeric_columns, *position_columns[1:]))))
    source = col("source_column")
    slot = when(source == "squad", col("column_no") - len(numeric_features)).when(
        source == "position", col("slot")
    )
    return number_rows(columns, ["part", "slot", "category"], "column_no").select(
        "column_no",
        concat_ws("_", source, "category").alias("column_name"),
        source,
        "category",
        slot.alias("slot"),
    )


def get_indicators(template: DataFrame, source: str) -> DataFrame:
    """Return the template rows for one of the `CATEGORIES`, renaming `category` to `source`."""
    return template.where(col("source_column") == source).withColumnRenamed(
        "category", source
    )


def with_slots(rows: DataFrame, template: DataFrame) -> DataFrame:
    """Add `squad_slot`, `position_slot` and the names of each row's active `indicators`.

    The first category, unseen categories and nulls map to slot 0, which sets no indicator. Also
    adds the sparse `indicator_vector`, with one element per indicator in template order.
    """
    counts = template.select(
        *(count_if(col("source_column") == name) for name in CATEGORIES)
    )
    widths = counts.first()
    # Repartition because template rows are so small that a scan puts too many squads in one task.
    num_partitions = rows.sparkSession.sparkContext.defaultParallelism
    squad_indicators = get_indicators(template, "squad").repartition(
        num_partitions, "squad"
    )
    squads = squad_indicators.select(
        "squad",
        col("slot").alias("squad_slot"),
        _vectors_by_position(col("slot"), *widths).alias("_vectors"),
    )
    # Safe to broadcast: four position groups give at most three rows.
    positions = broadcast(
        get_indicators(template, "position").select(
            "position", col("slot").cast("int").alias("position_slot")
        )
    )
    indicator_names = [
        when(col(f"{source}_slot") > 0, concat(lit(f"{source}_"), source))
        for source in CATEGORIES
    ]
    indexed = lookup(
        lookup(rows, squads, ["squad"]), positions, ["position"]
    ).withColumns(
        {
            **{
                f"{source}_slot": zero_if_null(f"{source}_slot")
                for source in CATEGORIES
            },
            "indicators": array_compact(array(*indicator_names)),
        }
    )
    one_row = rows.sparkSession.range(1, numPartitions=1)
    default_vectors = one_row.select(
        _vectors_by_position(lit(0), *widths).alias("_no_club")
    )
    vector = get(coalesce("_vectors", "_no_club"), "position_slot")
    encoded = indexed.crossJoin(broadcast(default_vectors)).withColumn(
        "indicator_vector", vector
    )
    return encoded.drop("_vectors", "_no_club")


def align_to_template(features: DataFrame, template: DataFrame) -> DataFrame:
    """Return each row's non-zero inputs in long format: (stat_id, column_no, column_name, value).

    Values are cast to float. Template columns that are missing or null in `features` are treated
    as 0, and features not in the template are dropped.
    """

    def make_entry(
        column_no: Column | int, name: Column | str, value: Column
    ) -> Column:
        return struct(
            lit(column_no).cast("bigint").alias("column_no"),
            lit(name).alias("column_name"),
            value.cast("float").alias("value"),
        )

    # Safe to collect: excluding squads, a template has one profile's features and three positions.
    entries = []
    for column in template.where(col("source_column") != "squad").collect():
        if column.source_column in features.columns:
            source = col(column.source_column)
            value = (
                source
                if column.category is None
                else (source == column.category).cast("int")
            )
            entries.append(make_entry(column.column_no, column.column_name, value))
    is_known_squad = col("column_no").isNotNull().cast("int")
    entries.append(make_entry(col("column_no"), col("column_name"), is_known_squad))
    return (
        lookup(features, get_indicators(template, "squad"), ["squad"])
        .select("stat_id", inline(array(*entries)))
        .where(col("value") != 0)
    )


def _vectors_by_position(squad_slot: Column, squads: int, positions: int) -> Column:
    """Precompute a squad's indicator vector per position slot; building them per row is too slow."""
    squad_index = when(squad_slot > 0, squad_slot - 1)
    index_lists = [
        [squad_index],
        *([squad_index, lit(squads + offset)] for offset in range(positions)),
    ]
    return array(
        *(_indicator_vector(indices, squads + positions) for indices in index_lists)
    )


def _indicator_vector(places: Sequence[Column], size: int) -> Column:
    """Build a sparse Spark ML vector with ones at the indices in `places`.

    Parsing JSON is the only way to construct one without a Python UDF.
    """
    indices = array_compact(array(*places))
    sparse = struct(
        lit(0).alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        array_repeat(lit(1.0), F.size(indices)).alias("values"),
    )
    as_json = to_json(struct(sparse.alias("vector")))
    return from_json(as_json, StructType().add("vector", VectorUDT()))["vector"]
