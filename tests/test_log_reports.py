"""Each match log line's path is parsed only once to extract its club and season."""

from pitchwork.plans import meetings
from pitchwork.sources.raw import RawTables
from tests.support import append_raw_rows, to_tuples


def test_path_is_parsed_once_per_line(spark, tmp_path, capsys):
    paths = ["raw/1/h2h/North_End_2024-2025_h2h.csv", "raw/1/h2h/notes.csv"]
    lines = [
        {"path": path, "match_date": "2024-09-01", "opponent": "Rovers"}
        for path in paths
    ]
    raw = RawTables(spark, append_raw_rows(tmp_path, "match_logs", lines))
    reports_df = meetings.reports(raw.read("match_logs")).select("team", "season")
    assert to_tuples(reports_df) == [("North End", "2024-2025")]

    reports_df.explain("codegen")
    assert capsys.readouterr().out.lower().count("substringindex") == 3
