"""Check model data against brute-force results and evaluate models on held-out data."""

import math
from collections import Counter, defaultdict
from statistics import mean

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegressionModel

from pitchwork.jobs import lookahead
from pitchwork.models.profiles import BASE, EXPERIMENT
from tests.brute_force.files import merge_players
from tests.support import assert_same_rows, for_job, records, run_sql_statement


def parametrize_jobs(jobs):
    names = [profile.name for profile in jobs]
    return pytest.mark.parametrize(("profile", "job"), list(jobs.items()), ids=names)


def index_by_stat_id(table):
    return {row.stat_id: row for row in records(table)}


def get_labelled_rows(duck, profile):
    rows = [
        row
        for row in records(run_sql_statement(duck, profile.feature_table))
        if (row.minutes or 0) > 90
    ]
    for row in rows:
        if profile is EXPERIMENT:
            row.crdy, row.crdr = row.crdy or 0.0, row.crdr or 0.0
        row.inputs = [getattr(row, name) for name in profile.numeric_features]
        row.points = None
        if None not in (row.gls, row.ast, row.crdy, row.crdr):
            goal_points = row.gls * {"FWD": 4, "MID": 5}.get(row.position, 6)
            row.points = 2 + goal_points + 3 * row.ast - row.crdy - 3 * row.crdr
    return rows


def get_complete_rows(duck, profile):
    return [
        row
        for row in get_labelled_rows(duck, profile)
        if None not in (*row.inputs, row.points)
    ]


def error_ratio(rows, target_col, prediction_col, power=1):
    """Return the test error relative to a baseline that always predicts the training mean."""
    train_mean = mean(getattr(row, target_col) for row in rows if row.split == "train")
    test_pairs = [
        (getattr(row, target_col), getattr(row, prediction_col))
        for row in rows
        if row.split == "test"
    ]
    model_error = sum(
        abs(actual - predicted) ** power for actual, predicted in test_pairs
    )
    return (
        model_error / sum(abs(actual - train_mean) ** power for actual, _ in test_pairs)
    ) ** (1 / power)


def assert_beats_mean_baseline(pairs):
    mean_points = mean(points for points, _ in pairs)
    mae = mean(abs(points - predicted) for points, predicted in pairs)
    assert mae <= 0.6 * mean(abs(points - mean_points) for points, _ in pairs)


def assert_ranked(rows):
    sorted_rows = sorted(
        rows,
        key=lambda row: (
            -row.predicted_points,
            getattr(row, "stat_id", row.points_rank),
        ),
    )
    assert [row.points_rank for row in sorted_rows] == list(range(1, len(rows) + 1))


@for_job(lookahead.next_season_backtest)
def test_next_season_backtest_beats_mean_baseline(job, result_of, duck):
    master = index_by_stat_id(run_sql_statement(duck, "player_season_master"))
    seasons = sorted({row.season for row in master.values()})
    keyed_rows = [
        ((row.player, master[row.stat_id].nation, seasons.index(row.season)), row)
        for row in get_complete_rows(duck, BASE)
        if row.player is not None
    ]
    key_counts = Counter(key for key, _ in keyed_rows)
    unique_rows = {key: row for key, row in keyed_rows if key_counts[key] == 1}
    splits = dict.fromkeys(seasons, "train") | {seasons[-1]: "test"}
    expected = [
        (
            row.stat_id,
            next_row.stat_id,
            splits[next_row.season],
            next_row.points / next_row.nineties,
        )
        for (*player_key, season_index), row in unique_rows.items()
        if (next_row := unique_rows.get((*player_key, season_index + 1)))
    ]
    assert_same_rows(result_of(job).drop_columns("predicted_p90"), expected)
    assert (
        error_ratio(records(result_of(job)), "next_points_p90", "predicted_p90") <= 0.92
    )


@for_job(lookahead.next_gameweek_forecast)
def test_next_gameweek_forecast_beats_mean_baseline(job, result_of, duck):
    form_rows = [
        row
        for row in records(run_sql_statement(duck, "player_gameweek_form"))
        if row.form_matches
    ]
    latest = {
        r.player_id: r
        for r in sorted(form_rows, key=lambda row: (row.kickoff_time, row.entry_no))
    }
    expected = [
        (
            r.player_id,
            r.entry_no,
            "test" if r is latest[r.player_id] else "train",
            r.total_points,
        )
        for r in form_rows
    ]
    assert_same_rows(result_of(job).drop_columns("predicted_points"), expected)
    assert (
        error_ratio(records(result_of(job)), "total_points", "predicted_points", 2)
        <= 0.99
    )


def test_saved_gameweek_model_scores_the_next_fixture(spark, data_dir, duck, tmp_path):
    lookahead.next_gameweek_forecast(spark, data_dir, str(tmp_path))
    (model_path,) = tmp_path.glob("next_gameweek_forecast/_model-*")
    model = LinearRegressionModel.load(str(model_path))
    history_by_player = defaultdict(list)
    for row in records(run_sql_statement(duck, "gameweek_history")):
        if None not in (row.kickoff_time, row.total_points):
            history_by_player[row.player_id].append(row)
    expected = []
    for row in records(run_sql_statement(duck, "next_fixture_outlook")):
        weeks = sorted(
            history_by_player[row.player_id], key=lambda w: (w.kickoff_time, w.entry_no)
        )
        form = [
            mean(
                [value for w in weeks[-5:] if (value := getattr(w, name)) is not None]
                or [0]
            )
            for name in ("total_points", "minutes", "expected_goals")
        ]
        match_count = len(weeks[-5:])
        cumulative_points = sum(week.total_points for week in weeks)
        features = Vectors.dense(
            match_count, *form, cumulative_points, row.side == "home"
        )
        fixture = row.team_name, row.match_date, row.side, row.opponent
        expected.append(
            (
                row.player_id,
                row.full_name,
                *fixture,
                match_count,
                model.predict(features),
            )
        )
    assert {0, 5} <= {row[-2] for row in expected}
    assert_same_rows(
        lookahead.next_fixture_points(spark, data_dir, str(tmp_path)), expected
    )
