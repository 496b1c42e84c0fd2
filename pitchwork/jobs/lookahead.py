"""Jobs that forecast points using only point-in-time features."""

from __future__ import annotations

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pitchwork.functions.football import zero_if_null
from pitchwork.models import backtests
from pitchwork.models.profiles import PREDICTION
from pitchwork.plans import fixtures, game, player_seasons
from pitchwork.sources.folders import UniqueFolder
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import materialize
from pitchwork.sources.warehouse import Warehouse

_GAMEWEEK_FORECAST = "next_gameweek_forecast"


def next_season_backtest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict points per 90 from the previous season, holding out the latest season for testing.

    Returns one row per player and pair of successive seasons. The table metadata records the test
    error of the model and of a baseline that predicts the training mean.
    """
    master_df = player_seasons.consolidate(
        RawTables(spark, data_dir).read("season_stats")
    )
    pairs = materialize(backtests.season_pairs(master_df))
    label_col = "next_points_p90"
    prediction_col = "predicted_p90"
    table = Warehouse(spark, out_dir).table("next_season_backtest")
    return table.replace(
        backtests.predict(pairs, backtests.fit(pairs, label_col), prediction_col),
        counts=backtests.error_metrics(pairs, label_col, prediction_col),
    )


def next_gameweek_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save a model that predicts gameweek points from form.

    Returns one row per gameweek after a player's first; each player's last is held out for testing.
    The table metadata records the test error of the model and of a training-mean baseline.
    """
    gameweeks = _load_gameweeks(RawTables(spark, data_dir))
    examples = materialize(backtests.gameweek_examples(game.with_form(gameweeks)))
    table = Warehouse(spark, out_dir).table(_GAMEWEEK_FORECAST)
    model = backtests.fit(examples, "total_points")
    metadata = {}
    if model is not None:
        model_folder = UniqueFolder(table.location, "_model-")
        model.save(model_folder.path)
        metadata["model"] = model_folder.name
    return table.replace(
        backtests.predict(examples, model, PREDICTION),
        counts=backtests.error_metrics(examples, "total_points", PREDICTION),
        notes=metadata,
        allow_empty=not table.exists(),
    )


def next_fixture_points(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict each player's points in their club's next fixture, from their form and the venue.

    `model_dir` is the `out_dir` of `next_gameweek_forecast`; if omitted, that job runs first.
    Predictions are null if that job had no training data. Players with no gameweek history have 0
    `form_matches` and are treated as having neither played nor scored.
    """
    if model_dir is None:
        model_dir = Warehouse(spark).folder.path
        next_gameweek_forecast(spark, data_dir, model_dir)
    forecast_table = Warehouse(spark, model_dir).table(_GAMEWEEK_FORECAST)
    model = None
    if model_folder := forecast_table.notes.get("model"):
        model = LinearRegressionModel.load(
            (forecast_table.location / model_folder).path
        )

    raw = RawTables(spark, data_dir)
    directory = game.build_player_directory(
        game.parse_snapshots(raw.read("api_snapshots"))
    )
    upcoming_fixtures = fixtures.filter_upcoming(
        fixtures.current(raw.read("fixture_rows"))
    )
    players = fixtures.join_next_fixture(directory, upcoming_fixtures).select(
        "player_id", "full_name", "team_name", "match_date", "side", "opponent"
    )
    examples = players.join(
        game.compute_current_form(_load_gameweeks(raw)), "player_id", "left"
    ).select(
        *players.columns,
        zero_if_null("form_matches").alias("form_matches"),
        backtests.form_inputs(col("side") == "home"),
    )
    return backtests.predict(examples, model, PREDICTION)


def _load_gameweeks(raw: RawTables) -> DataFrame:
    fields = [*game.FORM_FIELDS, "was_home"]
    return game.extract_gameweeks(
        game.parse_histories(raw.read("api_histories"), fields)
    )
