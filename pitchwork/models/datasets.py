"""Target labelling, train/test splitting and dataset validation."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, forall, inline, lit, struct, when

from pitchwork.errors import ValidationError
from pitchwork.functions.football import fantasy_points
from pitchwork.models.profiles import CATEGORIES, SEED, TARGET, Profile
from pitchwork.operators.columns import column_differences, union_all
from pitchwork.operators.numbering import exact_sample_condition
from pitchwork.plans.player_seasons import has_enough_minutes

TRAIN, TEST = "train", "test"
TEST_FRACTION = Fraction(1, 5)


def select_labelled_rows(
    features: DataFrame, profile: Profile, *extra_columns: str
) -> DataFrame:
    """Select the profile's features, target and `extra_columns` for seasons with enough minutes."""
    eligible = features.where(has_enough_minutes())
    if profile.zero_if_missing:
        eligible = eligible.fillna(0, list(profile.zero_if_missing))
    points = fantasy_points(
        position=col("position"),
        minutes=col("minutes"),
        goals=col("gls"),
        assists=col("ast"),
        yellow=col("crdy"),
        red=col("crdr"),
    )
    return eligible.select(
        *("stat_id", "season", "player", *CATEGORIES),
        *profile.features_among(features.columns),
        points.alias(TARGET),
        *extra_columns,
    )


def with_split(df: DataFrame) -> DataFrame:
    """Add `split`: 'test' for exactly a fifth of the rows, rounded up, else 'train'.

    The sample depends only on the ids, so every profile holds out the same players.
    """
    is_test = exact_sample_condition(df, "stat_id", TEST_FRACTION, SEED)
    return df.withColumn("split", when(is_test, TEST).otherwise(TRAIN))


def required_columns(dataset: DataFrame, profile: Profile) -> list[str]:
    """Return the columns that must be non-null for training and testing."""
    return [*profile.features_among(dataset.columns), TARGET]


def drop_incomplete_rows(dataset: DataFrame, profile: Profile) -> DataFrame:
    """Drop rows with a missing value in any of the `required_columns`."""
    return dataset.dropna(subset=required_columns(dataset, profile))


def null_checks(dataset: DataFrame, profile: Profile) -> DataFrame:
    """Return one row per required column with its null count and column and profile pass flags."""
    columns = required_columns(dataset, profile)
    row_count = count("*")
    passes = {name: (row_count > 0) & (count(name) == row_count) for name in columns}
    checks = [
        struct(
            lit(name).alias("column_name"),
            row_count.alias("row_count"),
            (row_count - count(name)).alias("null_count"),
            passes[name].alias("column_passes"),
        )
        for name in columns
    ]
    return dataset.agg(array(*checks).alias("checks")).select(
        lit(profile.name).alias("profile"),
        inline("checks"),
        forall("checks", lambda check: check["column_passes"]).alias("profile_passes"),
    )


def column_mismatch(
    train_columns: Sequence[str], test_columns: Sequence[str]
) -> str | None:
    """Describe how the train and test columns differ, or return None if they match."""
    missing, extra = column_differences(train_columns, test_columns)
    if missing or extra:
        return f"the test set lacks the columns {missing} and has the extra columns {extra}"
    return None


def validate(train: DataFrame, test: DataFrame, profile: Profile) -> dict[str, int]:
    """Validate the train and test sets and return their row counts.

    Raises `ValidationError` unless both are non-empty, have the same columns, include the target
    and have no nulls in the required columns.
    """
    if mismatch := column_mismatch(train.columns, test.columns):
        raise ValidationError(mismatch)
    if TARGET not in train.columns:
        raise ValidationError(f"the sets have no target column {TARGET}")
    columns = required_columns(train, profile)
    splits = {TRAIN: train, TEST: test}
    combined = union_all(
        df.withColumn("split", lit(split)) for split, df in splits.items()
    )
    count_exprs = [
        count("*").alias("rows"),
        *(count(name).alias(name) for name in columns),
    ]
    counts = {
        row["split"]: row
        for row in combined.groupBy("split").agg(*count_exprs).collect()
    }
    for split in splits:
        if split not in counts:
            raise ValidationError(
                f"the {split} set of the {profile.name} model has no usable row"
            )
        if null_columns := [
            name for name in columns if counts[split][name] < counts[split]["rows"]
        ]:
            raise ValidationError(
                f"the {split} set has missing values in {null_columns}"
            )
    return {split: row["rows"] for split, row in counts.items()}
