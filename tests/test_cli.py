"""Tests for the command-line interface."""

import csv
from pathlib import Path

import pytest

from pitchwork import cli
from tests.support import at, append_raw_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    """Reuse the test session, since building one would overwrite config other tests rely on."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)


def test_help_lists_batch_and_stream_jobs():
    assert {"league_table", "stream_fetch_health", "train_from_stored"} <= set(
        cli.build_parser().format_help().split()
    )


def test_passes_options_to_job_and_exports_csv(tmp_path):
    squads = [(1, 1, "Old Town", "wrong", "x"), (2, 1, "Old Town", "a1", "Old-Town")]
    data_dir = append_raw_rows(tmp_path, "squads", squads)
    append_raw_rows(
        tmp_path, "saved_files", [("Old_Town_2001_h2h.csv", "h2h", at("2024-01-01"))]
    )
    options = "--seasons 2001 2002 2003 --most-recent-season 2003 --site-address https://s.example"
    exit_code = cli.main(
        ["match_log_work_list", data_dir, "--csv", data_dir, *options.split()]
    )
    urls = {
        row["url"]
        for part_file in tmp_path.rglob("part-*.csv")
        for row in csv.DictReader(part_file.read_text().splitlines())
    }
    assert exit_code == 0
    page = "matchlogs/all_comps/Old-Town-Match-Logs-All-Competitions"
    assert urls == {
        f"https://s.example/en/squads/a1/{season}{page}" for season in ("2002/", "")
    }


def test_parses_repeated_conf_options():
    arguments = ["league_table", "data", "--conf", "a=1", "--conf", "b=x=y"]
    assert cli.build_parser().parse_args(arguments).conf == [("a", "1"), ("b", "x=y")]


def test_missing_input_exits_with_error_message(tmp_path, caplog):
    assert cli.main(["league_table", str(tmp_path)]) == 1
    assert "the raw table fixture_rows is missing" in caplog.text


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.discover_jobs() if f"`{name}`" not in readme] == []
