"""Pipeline stages that persist each step from raw data to a ranked forecast.

Each stage reads raw tables or upstream stage outputs, and fails with a clear error if an input is
missing. A stage always writes its main output table last, so the stage is complete if and only if
that table exists.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, desc, lit, when

from pitchwork.errors import ValidationError
from pitchwork.functions.football import zero_if_null
from pitchwork.models import datasets, encoding
from pitchwork.models.datasets import TEST, TRAIN
from pitchwork.models.evaluation import held_out_error
from pitchwork.models.forest import DEPTH, TREES, PointsModel
from pitchwork.models.profiles import PREDICTION, PROFILES, TARGET, Profile
from pitchwork.operators.numbering import number_rows
from pitchwork.plans import (
    fixtures,
    head_to_head,
    meetings,
    player_seasons,
    season_folders,
)
from pitchwork.session import run_concurrently
from pitchwork.settings import LEADERBOARD_SIZE
from pitchwork.sources.raw import RawTables
from pitchwork.sources.scratch import cached, materialize, staged
from pitchwork.sources.warehouse import StoredTable, Warehouse

log = logging.getLogger(__name__)

PLAYER_MASTER = "player_season_master"
PLAYER_FEATURES = "player_features"
FIXTURE_MASTER = "fixtures_master"
MEETING_MASTER = "h2h_master"
H2H_FEATURES = "player_h2h_features"


def dataset_table(warehouse: Warehouse, profile: Profile) -> StoredTable:
    """Return the table of a profile's training and test rows, partitioned by `split`."""
    return warehouse.table(f"model_data_{profile.name}")


def template_table(warehouse: Warehouse, profile: Profile) -> StoredTable:
    """Return the table of a profile's ordered input columns and categories."""
    return warehouse.table(f"model_columns_{profile.name}")


def model_table(warehouse: Warehouse, model_name: str) -> StoredTable:
    """Return the table where a model is saved."""
    return warehouse.table(f"models/{model_name}")


def scores_table(warehouse: Warehouse, model_name: str) -> StoredTable:
    """Return the table of a model's predictions on its training and test sets."""
    return warehouse.table(f"train_{model_name}_model")


def ranking_table(warehouse: Warehouse, model_name: str) -> StoredTable:
    """Return the table of a model's player ranking for the latest season."""
    return warehouse.table(f"predict_{model_name}_report")


def store_player_master(stat_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Consolidate the scraped stat rows and write the player master, partitioned by season."""
    return warehouse.table(PLAYER_MASTER).replace(
        player_seasons.consolidate(stat_rows, count("*").alias("rows_kept")),
        ["season"],
        counts={"rows_dropped": stat_rows.count() - zero_if_null(F.sum("rows_kept"))},
        only_counted=["rows_kept"],
        omit_if_empty=[*player_seasons.PLAYER_KEY, *player_seasons.STAT_COLUMNS],
    )


def consolidate_season_folders(
    raw: RawTables, warehouse: Warehouse, seasons: Sequence[str]
) -> DataFrame:
    """Merge the landed season folders, reporting skipped files and missing folders."""
    files = raw.read("landed_files")
    with cached(season_folders.current_files(files, seasons)) as parsed:
        missing = season_folders.missing_folders(files, seasons)
        skipped = parsed.select("path", "problem").union(missing)
        _, players = run_concurrently(
            raw.spark,
            partial(warehouse.report, "season_files", skipped),
            partial(materialize, season_folders.consolidate(parsed)),
        )
    return players


def store_folder_master(
    raw: RawTables, warehouse: Warehouse, seasons: Sequence[str]
) -> DataFrame:
    """Write the player master from landed season folders, assigning `stat_id` in key order."""
    players = season_folders.typed_figures(
        consolidate_season_folders(raw, warehouse, seasons)
    )
    sort_key = [*season_folders.FOLDER, *player_seasons.PLAYER_KEY]
    return warehouse.table(PLAYER_MASTER).replace(
        number_rows(players, sort_key, "stat_id"),
        ["season"],
        omit_if_empty=player_seasons.STAT_COLUMNS,
    )


def store_player_features(warehouse: Warehouse) -> DataFrame:
    """Build and write the feature table from the stored player master."""
    return warehouse.table(PLAYER_FEATURES).replace(
        player_seasons.features(warehouse.table(PLAYER_MASTER).read(), "pos"),
        ["season"],
        counts={"rows_without_pos": count_if(col("pos").isNull())},
        only_counted=["pos"],
    )


def store_fixture_master(fixture_rows: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Clean the latest schedules and write the fixture master, sorted by season and week."""
    has_null_goals = col("home_goals").isNull() | col("away_goals").isNull()
    return warehouse.table(FIXTURE_MASTER).replace(
        fixtures.current(fixture_rows),
        order_by=["season", asc_nulls_last("wk"), "row_id"],
        counts={
            "unreadable_dates": count(
                when(col("match_date").isNull(), col("date_text"))
            ),
            "unreadable_scores": count(when(has_null_goals, col("score"))),
        },
        only_counted=["date_text", "score"],
    )


def store_meeting_master(log_lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge the match logs and write the meeting master, sorted by season and date."""
    warehouse.report(
        "match_log_files",
        meetings.validate_log_files(log_lines),
        misnamed_files=count_if(col("problem") == meetings.MISNAMED_FILE),
        unreadable_dates=F.sum("unreadable_dates"),
    )
    return store_meetings(meetings.history(log_lines, reports=count("*")), warehouse)


def store_meetings(meetings_with_counts: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Add the merge key and write the meeting master; the input needs a `reports` count column."""
    stored = warehouse.table(MEETING_MASTER).replace(
        meetings.with_pair_key(meetings_with_counts),
        order_by=meetings.STORAGE_SORT_ORDER,
        counts={"duplicates_removed": F.sum(col("reports") - 1)},
        only_counted=["reports"],
    )
    return stored.drop(*meetings.PAIR)


def store_h2h_inputs(raw: RawTables, warehouse: Warehouse) -> None:
    """Write the three master tables that the head-to-head features depend on."""
    run_concurrently(
        raw.spark,
        partial(store_player_master, raw.read("season_stats"), warehouse),
        partial(store_fixture_master, raw.read("fixture_rows"), warehouse),
        partial(store_meeting_master, raw.read("match_logs"), warehouse),
    )


def load_fixture_history(warehouse: Warehouse) -> DataFrame:
    """Return each stored fixture with its clubs' head-to-head record from earlier meetings."""
    return head_to_head.build_fixture_history(
        warehouse.table(FIXTURE_MASTER).read(), warehouse.table(MEETING_MASTER).read()
    )


def store_h2h_features(warehouse: Warehouse) -> DataFrame:
    """Build and write the head-to-head feature table from the three stored master tables."""
    club_seasons = head_to_head.aggregate_club_seasons(load_fixture_history(warehouse))
    features = player_seasons.build_h2h_features(
        warehouse.table(PLAYER_MASTER).read(), club_seasons
    )
    return warehouse.table(H2H_FEATURES).replace(features, ["season"])


def store_dataset(warehouse: Warehouse, profile: Profile) -> DataFrame:
    """Write a profile's column template, then its encoded training and test sets."""
    labelled_rows = datasets.select_labelled_rows(
        warehouse.table(profile.feature_table).read(), profile
    )
    template, split_rows = run_concurrently(
        warehouse.spark,
        lambda: template_table(warehouse, profile).replace(
            encoding.build_column_template(
                labelled_rows, profile.features_among(labelled_rows.columns)
            )
        ),
        lambda: datasets.with_split(labelled_rows),
    )
    slot_columns = ["squad_slot", "position_slot"]
    encoded = encoding.with_slots(split_rows, template).select(
        *labelled_rows.drop(TARGET).columns,
        *slot_columns,
        TARGET,
        "split",
        *encoding.INDICATOR_COLUMNS,
    )
    split_counts = {
        f"{split}_rows": count_if(col("split") == split) for split in (TRAIN, TEST)
    }
    return dataset_table(warehouse, profile).replace(
        encoded, ["split"], counts=split_counts
    )


def prepare_features(raw: RawTables, warehouse: Warehouse, *profiles: Profile) -> None:
    """Run all stages needed to build the feature tables for `profiles` from the raw tables."""
    feature_stages = {
        PLAYER_FEATURES: store_player_features,
        H2H_FEATURES: store_h2h_features,
    }
    required_tables = {profile.feature_table for profile in profiles}
    if H2H_FEATURES in required_tables:
        store_h2h_inputs(raw, warehouse)
    else:
        store_player_master(raw.read("season_stats"), warehouse)
    run_concurrently(
        raw.spark,
        *(partial(feature_stages[table], warehouse) for table in required_tables),
    )


def prepare_datasets(raw: RawTables, warehouse: Warehouse, *profiles: Profile) -> None:
    """Run all stages needed to build the training and test sets for `profiles` from raw tables."""
    prepare_features(raw, warehouse, *profiles)
    run_concurrently(
        raw.spark, *(partial(store_dataset, warehouse, profile) for profile in profiles)
    )


def stored_column_mismatch(warehouse: Warehouse, profile: Profile) -> str | None:
    """Describe the column mismatch between a profile's training and test files.

    Returns None if the columns match or either split is missing.
    """
    table = dataset_table(warehouse, profile)
    train_columns = table.written_columns(TRAIN)
    test_columns = table.written_columns(TEST)
    return (
        datasets.column_mismatch(train_columns, test_columns)
        if train_columns and test_columns
        else None
    )


def train_model(
    warehouse: Warehouse,
    profile: Profile,
    model_name: str | None = None,
    trees: int = TREES,
    depth: int = DEPTH,
    model_warehouse: Warehouse | None = None,
) -> PointsModel:
    """Validate the stored splits, train and save a model, and write its predictions for both.

    `model_name` defaults to the profile name. The model is saved in `model_warehouse`, which
    defaults to `warehouse`.
    """
    model_name = model_name or profile.name
    dataset = dataset_table(warehouse, profile)
    if mismatch := stored_column_mismatch(warehouse, profile):
        raise ValidationError(mismatch)
    train, test = (
        datasets.drop_incomplete_rows(dataset.read([split]), profile)
        for split in (TRAIN, TEST)
    )
    split_counts = datasets.validate(train, test, profile)

    template = template_table(warehouse, profile).read()
    model = PointsModel.fit(train, template, profile, trees, depth)
    model.save(model_table(model_warehouse or warehouse, model_name))
    scores_table(warehouse, model_name).replace(
        model.predict(train.union(test)).select(
            "stat_id", "position", TARGET, "split", PREDICTION
        ),
        counts={
            "test_mae": held_out_error(col(PREDICTION)),
            "baseline_mae": held_out_error(lit(model.settings.mean_target)),
        },
        notes={
            "rows_set_aside": dataset.notes["rows_written"] - sum(split_counts.values())
        },
    )
    return model


def store_ranking(
    warehouse: Warehouse, model_name: str, model_warehouse: Warehouse | None = None
) -> DataFrame:
    """Rank the latest season's players with a saved model, export a CSV and log the top players.

    The profile is saved with the model, so inference always uses the same features as training.
    """
    model = PointsModel.load(model_table(model_warehouse or warehouse, model_name))
    features = warehouse.table(PROFILES[model.settings.profile].feature_table).read()
    latest_features = features.where(
        col("season") == player_seasons.get_latest_season(features)
    )
    # Stage instead of caching: every scoring task loads the forest, and caching would stop Spark
    # from coalescing small partitions.
    with staged(
        model.predict(latest_features).select("stat_id", "player", "squad", PREDICTION)
    ) as scored:
        ranked = number_rows(scored, [desc(PREDICTION), "stat_id"], "points_rank")

    table = ranking_table(warehouse, model_name)
    sorted_ranking = ranked.orderBy("points_rank")
    top_players, csv_path = run_concurrently(
        warehouse.spark,
        partial(sorted_ranking.take, LEADERBOARD_SIZE),
        partial(warehouse.export_csv, table.name, sorted_ranking),
    )
    for row in top_players:
        log.info(
            "%2d. %s (%s) %.2f", row.points_rank, row.player, row.squad, row[PREDICTION]
        )
    return table.replace(ranked, notes={"csv": csv_path})
