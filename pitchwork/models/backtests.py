"""Backtests that use only features available before the target period.

The season models suffer from target leakage: they see the goals and assists that their target is
derived from, so their errors are optimistic. The next-season and gameweek backtests measure real
forecast accuracy. Both use ridge regression: the signal is weak and nearly linear, and fitting
takes a single pass regardless of row count.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lead,
    lit,
    sqrt,
    struct,
    when,
)

from pitchwork.functions.football import zero_if_null
from pitchwork.models import datasets
from pitchwork.models.datasets import TEST, TRAIN
from pitchwork.models.profiles import BASE, TARGET
from pitchwork.operators.picking import first_per_key
from pitchwork.plans import player_seasons
from pitchwork.plans.game import FORM_COLUMNS

_RIDGE_PENALTY = 0.01


def season_pairs(master: DataFrame) -> DataFrame:
    """Pair each player-season's `inputs` with next season's points per 90 and assign a `split`.

    Players are keyed by name and nation; a key that is not unique in a season is excluded from
    that season. Pairs that end in the latest season form the test set.
    """
    seasons = sorted(
        season for (season,) in master.select("season").distinct().collect()
    )
    season_no = array_position(lit(seasons).cast("array<string>"), col("season"))
    player_key = ["player", "nation"]
    labelled = datasets.select_labelled_rows(
        player_seasons.features(master, "nation"), BASE, "nation"
    )
    season_stats = datasets.drop_incomplete_rows(
        labelled.where(col("player").isNotNull()), BASE
    ).select(
        *player_key,
        season_no.alias("season_no"),
        "stat_id",
        (col(TARGET) / col("nineties")).alias("points_p90"),
        "position",
        *BASE.numeric_features,
    )
    deduplicated = first_per_key(
        season_stats, [*player_key, "season_no"], ["stat_id"], alone=count("*") == 1
    )

    # After deduplication, each window partition has at most one row per season.
    player_window = Window.partitionBy(*player_key).orderBy("season_no")
    next_season = lead(struct("season_no", "stat_id", "points_p90")).over(player_window)
    return (
        deduplicated.where("alone")
        .withColumn("later", next_season)
        .where(col("later.season_no") == col("season_no") + 1)
        .select(
            "stat_id",
            col("later.stat_id").alias("next_stat_id"),
            when(col("later.season_no") == len(seasons), TEST)
            .otherwise(TRAIN)
            .alias("split"),
            col("later.points_p90").alias("next_points_p90"),
            _season_inputs().alias("inputs"),
        )
    )


def gameweek_examples(form_features: DataFrame) -> DataFrame:
    """Build examples from gameweeks with prior form, holding out each player's last for testing."""
    player_window = Window.partitionBy("player_id").orderBy("kickoff_time", "entry_no")
    split = when(lead("entry_no").over(player_window).isNull(), TEST).otherwise(TRAIN)
    inputs = form_inputs(col("was_home"))
    return form_features.where(col("form_matches") > 0).select(
        "player_id", "entry_no", split.alias("split"), "total_points", inputs
    )


def form_inputs(is_home: Column) -> Column:
    """Build the gameweek model's `inputs` from player form and venue, filling nulls with 0."""
    values = [*map(col, FORM_COLUMNS), is_home]
    return array(*(zero_if_null(value.cast("double")) for value in values)).alias(
        "inputs"
    )


def fit(examples: DataFrame, target: str) -> LinearRegressionModel | None:
    """Regress `target` on `inputs` over the training split, or return None if it is empty."""
    train = examples.where(col("split") == TRAIN)
    if train.isEmpty():
        return None
    estimator = LinearRegression(
        labelCol=target, regParam=_RIDGE_PENALTY, solver="normal"
    )
    return estimator.fit(train.withColumn("features", array_to_vector("inputs")))


def predict(
    examples: DataFrame, model: LinearRegressionModel | None, output_column: str
) -> DataFrame:
    """Replace `inputs` with predictions in `output_column`, which is null if `model` is None."""
    if model is None:
        return examples.withColumn(output_column, lit(None).cast("double")).drop(
            "inputs"
        )
    scored = model.transform(examples.withColumn("features", array_to_vector("inputs")))
    return scored.withColumnRenamed("prediction", output_column).drop(
        "inputs", "features"
    )


def error_metrics(
    examples: DataFrame, target: str, prediction_column: str
) -> dict[str, Column]:
    """Return test MAE and RMSE aggregates for the predictions and a training-mean baseline."""
    train_mean = examples.where(col("split") == TRAIN).agg(avg(target)).first()[0]
    metrics = {}
    for name, prediction in {
        "test": col(prediction_column),
        "baseline": lit(train_mean).cast("double"),
    }.items():
        error = when(col("split") == TEST, prediction - col(target))
        metrics[f"{name}_mae"] = avg(F.abs(error))
        metrics[f"{name}_rmse"] = sqrt(avg(error * error))
    return metrics


def _season_inputs() -> Column:
    """Return the base features plus an indicator and an xG interaction per outfield position."""
    inputs = [col(name) for name in BASE.numeric_features]
    for position in ("DEF", "MID", "FWD"):
        indicator = (col("position") == position).cast("double")
        inputs += [indicator, indicator * col("xg_p90")]
    return array(*inputs)
