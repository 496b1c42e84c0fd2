"""Jobs that run a single stage on tables written by upstream jobs.

Here `data_dir` is the upstream jobs' `out_dir`. Inputs are not rebuilt, so a missing table raises
an error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchwork.jobs import stages
from pitchwork.models.encoding import INDICATOR_COLUMNS
from pitchwork.models.forest import DEPTH, TREES
from pitchwork.models.profiles import BASE, profile_named
from pitchwork.sources.warehouse import Warehouse


def stored_table(
    spark: SparkSession, data_dir: str, table: str = stages.PLAYER_MASTER
) -> DataFrame:
    """Read the current version of a stored table or report."""
    return Warehouse(spark, data_dir).table(table).read()


def stored_leftovers(
    spark: SparkSession, data_dir: str, table: str = stages.PLAYER_MASTER
) -> DataFrame:
    """List a stored table's obsolete directories without deleting them."""
    paths = Warehouse(spark, data_dir).table(table).leftovers()
    return spark.createDataFrame([(path,) for path in paths], "path string")


def stored_compaction(
    spark: SparkSession, data_dir: str, table: str = stages.MEETING_MASTER
) -> DataFrame:
    """Compact a table to restore read performance after many small merges."""
    return Warehouse(spark, data_dir).table(table).compact()


def features_from_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the feature table from the stored player master."""
    return stages.store_player_features(Warehouse(spark, data_dir))


def h2h_features_from_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the head-to-head feature table from the three stored master tables."""
    return stages.store_h2h_features(Warehouse(spark, data_dir))


def model_data_from_stored(
    spark: SparkSession, data_dir: str, profile: str = BASE.name
) -> DataFrame:
    """Prepare a profile's training and test sets from its stored feature table."""
    dataset = stages.store_dataset(Warehouse(spark, data_dir), profile_named(profile))
    return dataset.drop(*INDICATOR_COLUMNS)


def train_from_stored(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str | None = None,
    trees: int = TREES,
    depth: int = DEPTH,
    profile: str = BASE.name,
) -> DataFrame:
    """Train a model on a profile's stored dataset and save it in `model_dir` (or `data_dir`)."""
    warehouse = Warehouse(spark, data_dir)
    model_warehouse = Warehouse(spark, model_dir or data_dir)
    stages.train_model(
        warehouse, profile_named(profile), model_name, trees, depth, model_warehouse
    )
    return stages.scores_table(warehouse, model_name or profile).read()


def predict_from_stored(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    model_name: str = BASE.name,
) -> DataFrame:
    """Rank the latest season's players using the stored features and a saved model."""
    warehouse = Warehouse(spark, data_dir)
    model_warehouse = Warehouse(spark, model_dir or data_dir)
    return stages.store_ranking(warehouse, model_name, model_warehouse).orderBy(
        "points_rank"
    )
