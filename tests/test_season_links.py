"""Test that linking fantasy players to season rows normalizes each name only once."""

from pitchwork.plans import identities
from tests.support import make_df, to_tuples


def test_python_udf_runs_once_per_join_side(spark, capsys):
    players = [(1, "Zoë  Field", "A"), (2, " ", "A"), (3, None, "A")]
    directory_df = make_df(
        spark, "player_id bigint, full_name string, team_name string", players
    )
    season_rows = [
        (10, "zoe field", "A", 90),
        (11, "ZOË FIELD", "A", 900),
        (12, "", "A", 5),
    ]
    schema = "stat_id bigint, player string, squad string, minutes double"
    links_df = identities.link_to_season_rows(
        directory_df, make_df(spark, schema, season_rows)
    )

    actual = to_tuples(links_df.select("player_id", "candidates", "stat_id"))
    assert sorted(actual) == [(1, 2, 11), (2, 0, None), (3, 0, None)]
    links_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 2
