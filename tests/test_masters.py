"""Test the master tables, their stored output and reports on small hand-computed examples."""

from datetime import date

import pytest

from pitchwork.errors import MissingInputError
from pitchwork.jobs import (
    audits,
    clubs,
    fantasy,
    landing,
    linking,
    seasons,
    stored,
    upserts,
)
from pitchwork.sources.warehouse import Warehouse
from tests.support import assert_same_rows, at, append_raw_rows

NOW = at("2024-06-01")


def make_stat_row(row_id, kind, player, pos, **overrides):
    key = {"season": "2024", "player": player, "pos": pos, "squad": "Reds", "age": "25"}
    return {
        "row_id": row_id,
        "league_id": 1,
        "kind": kind,
        "rk": "1",
        **key,
        **overrides,
    }


def make_log_line(club, line_no, match_date, opponent, result, scored, conceded):
    return (
        f"h2h/{club}_2024_h2h.csv",
        line_no,
        match_date,
        "Cup",
        opponent,
        result,
        scored,
        conceded,
        NOW,
    )


def fixture(row_id, match_date, home, away, score=None):
    return row_id, 1, "2024", NOW, "1", match_date, home, None, score, None, away


def test_stat_kinds_merge_on_null_keys_and_authoritative_kind_takes_precedence(
    spark, tmp_path
):
    rows = [
        make_stat_row(1, "shooting", "Ann", "FW", gls="99", sh="7"),
        make_stat_row(2, "standard", "Ann", "FW", minutes="180", gls="2", xg="1.5"),
        make_stat_row(3, "standard", "Ann", "FW", minutes="999", ast="9"),
        make_stat_row(4, "shooting", "Cy", None, gls="1", sh="1"),
        make_stat_row(5, "standard", "Player", "Pos", rk="Rk"),
    ]
    out_dir = str(tmp_path / "out")
    features_df = seasons.player_features(
        spark, append_raw_rows(tmp_path, "season_stats", rows), out_dir
    )
    assert_same_rows(
        features_df.select(
            "stat_id", "position", "minutes", "ast", "xg_p90", "gls_minus_xg"
        ),
        [(1, "FWD", 180.0, 0.0, 0.75, 0.5), (4, "GK", None, 0.0, 0.0, 0.0)],
    )
    master = Warehouse(spark, out_dir).table("player_season_master")
    assert_same_rows(
        master.read().select("player", "gls", "sh"), [("Ann", 2, 7), ("Cy", None, 1)]
    )
    assert not {"nation", "ast", "touches"} & set(master.written_columns("2024"))
    assert (master.notes["rows_written"], master.notes["rows_dropped"]) == (2, 1)
    assert (
        Warehouse(spark, out_dir).table("player_features").notes["rows_without_pos"]
        == 1
    )


def test_h2h_history_counts_each_prior_match_once(spark, tmp_path):
    lines = [
        make_log_line("Reds", 1, "2023-09-01", "Blues", "W", "3", "1"),
        make_log_line("Reds", 2, "Date", "Opponent", "Result", "GF", "GA"),
        make_log_line("Reds", 3, "2024-02-01", "Blues", "D", "1", "1"),
        make_log_line("Reds", 4, "2024-03-01", "Greens", "L", "0", "2"),
        make_log_line("Blues", 1, "1/9/2023", "Reds", "L", "1", "3"),
        make_log_line("Blues", 2, "2024-02-01", "Reds", "D", "1", "1"),
        make_log_line("Blues", 3, "2024-04-01", "Reds", "W (pens)", "1 (4)", None),
        make_log_line("", 1, "2024-01-01", "Reds", "W", "9", "0"),
    ]
    fixtures = [
        fixture(1, "2024-02-01", "Reds", "Blues", "(4) 1–1 (3)"),
        fixture(2, "2024-05-01", "Blues", "Reds"),
        fixture(3, "2024-05-01", "Greens", "Blues"),
        fixture(4, "TBC", "Reds", "Greens"),
        fixture(5, "2024-05-02", "Greens", "Reds"),
    ]
    append_raw_rows(tmp_path, "match_logs", lines)
    out_dir = str(tmp_path / "out")
    history_df = clubs.fixture_h2h_history(
        spark, append_raw_rows(tmp_path, "fixture_rows", fixtures), out_dir
    )
    assert_same_rows(
        history_df.drop("season", "match_date", "home", "away"),
        [
            (1, 1, 1, 3, 0, 1),
            (2, 3, 1 / 3, 1, 1 / 3, 2),
            (3, 0, 0, 0, 0, 0),
            (4, 0, 0, 0, 0, 0),
            (5, 1, 1, 2, 0, 0),
        ],
    )
    get_table = Warehouse(spark, out_dir).table
    assert get_table("h2h_master").notes == {"rows_written": 4, "duplicates_removed": 2}
    assert get_table("fixtures_master").notes == {
        "rows_written": 5,
        "unreadable_dates": 1,
        "unreadable_scores": 1,
    }
    assert get_table("reports/match_log_files").notes == {
        "rows_written": 2,
        "misnamed_files": 1,
        "unreadable_dates": 1,
    }


def test_club_name_variants_share_h2h_history(spark, tmp_path):
    lines = [
        make_log_line("Reds", 1, "2023-09-01", "BLUES", "W", "3", "1"),
        make_log_line("Blues", 1, "2023-09-01", "Reds FC", "L", "1", "3"),
        make_log_line("Blues", 2, "2023-10-01", "Reds", "W", "1", "0"),
    ]
    fixtures = [
        fixture(1, "2024-02-01", "Reds", "Blues "),
        fixture(2, "2024-03-01", "Blues", "REDS"),
    ]
    append_raw_rows(tmp_path, "match_logs", lines)
    append_raw_rows(tmp_path, "fixture_rows", fixtures)
    append_raw_rows(
        tmp_path, "squads", [(1, 1, "Reds", "r", "Reds"), (2, 1, "Blues", "b", "Blues")]
    )
    append_raw_rows(tmp_path, "api_snapshots", [])
    data_dir = append_raw_rows(
        tmp_path,
        "season_stats",
        [make_stat_row(1, "standard", "Ann", "FW", squad="en Reds")],
    )
    features_df = linking.player_h2h_features_resolved(spark, data_dir)
    h2h_df = features_df.select("squad", "home_win_share", "away_avg_goals")
    assert_same_rows(h2h_df, [("Reds", 0.5, 1.5)])


def test_collection_gaps_include_uncollected_seasons_but_not_name_variants(
    spark, tmp_path
):
    fixtures = [
        fixture(1, "2024-02-01", "Reds FC", "BLUES", "1–0"),
        fixture(2, "2024-03-01", "Blues", "Reds", "0–0"),
        fixture(3, "2024-04-01", "Blues", "Reds"),
        (4, 1, "2025", NOW, "1", "2025-01-01", "Reds", None, "2–2", None, "Blues"),
    ]
    sides = [(2, "Reds", "Blues"), (2, "Blues", "Reds"), (3, "Reds", "Blues")]
    appearances = [
        (n, "P", "2024", date(2024, side[0], 1), *side[1:])
        for n, side in enumerate(sides)
    ]
    append_raw_rows(tmp_path, "fixture_rows", fixtures)
    data_dir = append_raw_rows(tmp_path, "player_matches", appearances)
    assert_same_rows(
        audits.match_collection_gaps(spark, data_dir, ["2024", "2025"]),
        [
            ("2024", date(2024, 3, 1), "Blues", "Reds", 0, 1),
            ("2025", date(2025, 1, 1), "Reds", "Blues", 0, 0),
        ],
    )


def test_long_season_value_from_file_name_is_stored(spark, tmp_path):
    season = "s" * 260
    line = (
        f"h2h/Reds_{season}_h2h.csv",
        1,
        "2020-01-01",
        "Cup",
        "Blues",
        "D",
        "0",
        "0",
        NOW,
    )
    master_df = clubs.h2h_master(spark, append_raw_rows(tmp_path, "match_logs", [line]))
    assert_same_rows(master_df.select("season"), [(season,)])


def test_upsert_moves_match_to_new_season_without_rewriting_other_rows(spark, tmp_path):
    old_match = (
        "h2h/Reds_2020_h2h.csv",
        1,
        "2020-01-01",
        "Cup",
        "Blues",
        "D",
        "0",
        "0",
        NOW,
    )
    pending_match = make_log_line("Reds", 1, "2024-09-01", "Blues", None, None, None)
    new_file = (
        "raw/1/h2h/Blues_2025_h2h.csv",
        NOW,
        "Date,Opponent,Result\n2024-09-01,Reds,W\n",
    )
    append_raw_rows(tmp_path, "match_logs", [old_match, pending_match])
    data_dir = append_raw_rows(tmp_path, "landed_files", [new_file])
    out_dir = str(tmp_path / "out")
    files_before = clubs.h2h_master(spark, data_dir, out_dir).inputFiles()
    upserts.h2h_merge_new_files(spark, data_dir, out_dir)
    master = Warehouse(spark, out_dir).table("h2h_master")
    assert_same_rows(
        master.read().select("season", "result"), [("2020", "D"), ("2025", "W")]
    )
    assert set(files_before) < set(master.read().inputFiles())
    assert master.notes["rows_written"] == 1


def test_master_is_not_written_without_valid_rows(spark, tmp_path):
    data_dir = append_raw_rows(
        tmp_path,
        "season_stats",
        [make_stat_row(1, "standard", "Player", "Pos", rk="Rk")],
    )
    out_dir = str(tmp_path / "out")
    assert seasons.player_features(spark, data_dir, out_dir).isEmpty()
    with pytest.raises(MissingInputError, match="player_season_master is missing"):
        stored.features_from_stored(spark, out_dir)


def test_new_api_fields_are_stored_and_type_mismatches_become_null(spark, tmp_path):
    # Synthetic responses: the first has a new field and a type mismatch, the second is truncated.
    fetches = [
        (
            1,
            1,
            NOW,
            200,
            '{"history": [{"minutes": 90, "saves": 4}, {"minutes": "many"}]}',
        ),
        (2, 2, NOW, 200, '{"history": [{"minutes": 9'),
    ]
    out_dir = str(tmp_path / "out")
    fantasy.gameweek_history(
        spark, append_raw_rows(tmp_path, "api_histories", fetches), out_dir
    )
    get_table = Warehouse(spark, out_dir).table
    gameweeks_df = stored.stored_table(spark, out_dir, "gameweek_history")
    assert_same_rows(gameweeks_df.select("minutes", "saves"), [(90, "4"), (None, None)])
    assert_same_rows(
        get_table("reports/players_without_history").read(), [(2, "no valid fetch")]
    )


def test_season_folders_on_disk_are_consolidated(spark, tmp_path):
    season_dir = tmp_path / "my data" / "raw" / "north league" / "2024"
    season_dir.mkdir(parents=True)
    key_header = "Player,Nation,Pos,Squad,Age"
    (season_dir / "standard.csv").write_text(
        f"{key_header},Gls,Notes\nZoë,,FW,Reds,25,2,\n", "utf-8"
    )
    (season_dir / "shooting.csv").write_text(
        f"{key_header},Gls,Sh\nZoë,,FW,Reds,25,99,7\n", "utf-8"
    )
    (season_dir / "other.csv").write_text("Player,Nation,Pos\n")
    data_dir = str(tmp_path / "my data")
    out_dir = str(tmp_path / "out")
    stats_df = landing.season_folders_consolidate(
        spark, data_dir, out_dir, ["2024", "2025"]
    )
    assert_same_rows(
        stats_df.select("player", "stat", "value"),
        [("Zoë", "Gls", "2"), ("Zoë", "Sh", "7")],
    )
    get_table = Warehouse(spark, out_dir).table
    assert get_table("folder_master").read().columns[-3:] == ["age", "Gls", "Sh"]
    assert_same_rows(
        get_table("reports/season_files").read(),
        [
            ("raw/north league/2024/other.csv", "lacks Squad, Age"),
            ("raw/north league/2025", "folder missing"),
        ],
    )
