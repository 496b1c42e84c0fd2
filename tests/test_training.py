"""Test model features, data leakage, input validation and model persistence."""

import csv
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from pitchwork.errors import MissingInputError, ValidationError
from pitchwork.jobs import linking, stages, stored
from pitchwork.models import datasets
from pitchwork.models.profiles import BASE, PREDICTION, TARGET
from pitchwork.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_df, records

# Includes only a subset of the base profile's features to simulate an incomplete scrape.
FEATURES_SCHEMA = (
    "stat_id bigint, season string, player string, squad string, position string, "
    "minutes double, gls double, ast double, crdy double, crdr double, xg_p90 double"
)
NUM_TREES = 5


def collect_predictions(model, df):
    return dict(model.predict(df).select("stat_id", PREDICTION).collect())


@pytest.fixture(scope="module")
def warehouse(spark, tmp_path_factory):
    rng, rows = random.Random(5), []
    for stat_id in range(201):
        season = rng.choice(["2024", "2025"])
        squad = rng.choice(["A", "B", "b", None])
        position = rng.choice(["DEF", "FWD"])
        goals = rng.randrange(10)
        yellow_cards = None if stat_id < 3 else 0
        stats = 900, goals, 0, yellow_cards, 0, goals / 10
        rows.append((stat_id, season, f' P, "{stat_id}"', squad, position, *stats))
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("training")))
    warehouse.table(BASE.feature_table).replace(make_df(spark, FEATURES_SCHEMA, rows))
    stages.store_dataset(warehouse, BASE)
    return warehouse


@pytest.fixture(scope="module")
def dataset(warehouse):
    return stages.dataset_table(warehouse, BASE).read()


@pytest.fixture(scope="module")
def model(warehouse):
    return stages.train_model(warehouse, BASE, trees=NUM_TREES)


def test_first_and_null_categories_encode_as_all_zeros(dataset):
    indicators = {
        (row.squad, row.position): row.indicators for row in dataset.collect()
    }
    assert indicators["A", "DEF"] == indicators[None, "DEF"] == []
    assert indicators["b", "FWD"] == ["squad_b", "position_FWD"]
    for row in dataset.collect():
        names = ("squad_B", "squad_b", "position_FWD")
        assert list(row.indicator_vector.toArray()) == [
            name in row.indicators for name in names
        ]


def test_model_uses_available_features_and_excludes_incomplete_rows(model, warehouse):
    assert model.settings.numeric_features == ["xg_p90", "minutes", "crdy", "crdr"]
    assert model.forest.getNumTrees == NUM_TREES
    assert stages.scores_table(warehouse, "base").notes["rows_set_aside"] == 3


def test_model_is_independent_of_test_labels_and_row_order(
    spark, model, warehouse, dataset
):
    corrupted_target = when(col("split") == "test", 1e6).otherwise(col(TARGET))
    other_warehouse = Warehouse(spark)
    shuffled_df = dataset.withColumn(TARGET, corrupted_target).repartition(7)
    stages.dataset_table(other_warehouse, BASE).replace(shuffled_df, ["split"])
    stages.template_table(other_warehouse, BASE).replace(
        stages.template_table(warehouse, BASE).read()
    )
    retrained = stages.train_model(other_warehouse, BASE, trees=NUM_TREES)
    assert collect_predictions(retrained, dataset) == collect_predictions(
        model, dataset
    )


def test_unseen_null_and_reference_squads_get_the_same_prediction(spark, model):
    rows = [
        (stat_id, "2026", "P", squad, "FWD", 900, 0, 0, None, 0, 0.5)
        for stat_id, squad in enumerate(["A", "New", None])
    ]
    assert (
        len(
            set(
                collect_predictions(
                    model, make_df(spark, FEATURES_SCHEMA, rows)
                ).values()
            )
        )
        == 1
    )


def test_ranking_is_exported_in_order(spark, model, warehouse):
    ranking = records(stored.predict_from_stored(spark, warehouse.folder.path))
    export_dir = stages.ranking_table(
        Warehouse(spark, warehouse.folder.path), "base"
    ).notes["csv"]
    csv_rows = [
        csv_row
        for part_file in sorted(Path(export_dir).glob("*.csv"))
        for csv_row in csv.DictReader(part_file.read_text().splitlines())
    ]
    assert [
        (csv_row["player"], float(csv_row[PREDICTION])) for csv_row in csv_rows
    ] == [(row.player, row.predicted_points) for row in ranking]


def test_players_without_a_season_row_are_reported(spark, model, warehouse, samples):
    out_warehouse = Warehouse(spark)
    data_dir = str(samples / "sf0.001")
    linking.forecast_value_ranking(
        spark, data_dir, out_warehouse.folder.path, warehouse.folder.path
    )
    links = records(linking.directory_stats_link(spark, data_dir))
    unlinked = [
        (row.player_id, "no season row") for row in links if row.stat_id is None
    ]
    assert unlinked
    assert_same_rows(
        out_warehouse.table("reports/unlinked_players").read()["player_id", "problem"],
        unlinked,
    )


def test_validation_raises_descriptive_errors(dataset):
    complete_df = datasets.drop_incomplete_rows(dataset, BASE)
    with pytest.raises(ValidationError, match="the test set .* has no usable row"):
        datasets.validate(complete_df, complete_df.limit(0), BASE)
    with pytest.raises(
        ValidationError, match=r"missing values in \['crdy', 'fantasy_points'\]"
    ):
        datasets.validate(dataset, complete_df, BASE)
    schema_mismatch_pattern = r"lacks the columns \['crdr'\] .* extra columns \['red'\]"
    with pytest.raises(ValidationError, match=schema_mismatch_pattern):
        datasets.validate(
            complete_df, complete_df.withColumnRenamed("crdr", "red"), BASE
        )
    with pytest.raises(ValidationError, match="no target column"):
        datasets.validate(complete_df.drop(TARGET), complete_df.drop(TARGET), BASE)


@pytest.mark.parametrize(
    ("stage", "message"),
    [
        (stored.h2h_features_from_stored, "fixtures_master is missing"),
        (stored.model_data_from_stored, "player_features is missing"),
        (stored.train_from_stored, "model_data_base is missing"),
        (stored.predict_from_stored, "no saved model"),
    ],
)
def test_stage_raises_on_missing_input(spark, tmp_path, stage, message):
    with pytest.raises(MissingInputError, match=message):
        stage(spark, str(tmp_path))
