"""Compare ratings, entity resolution and sketches with exact pure-Python computations."""

import math
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from statistics import mean

import pytest

from pitchwork.jobs import clubs, linking, matches, seasons
from pitchwork.plans import identities, ratings
from tests.support import (
    assert_same_rows,
    make_df,
    for_job,
    read_raw_rows,
    records,
    run_sql_statement,
)

MEETINGS_SCHEMA = (
    "team string, opponent string, match_date date, result string, "
    "goals_for double, goals_against double"
)


@pytest.fixture(scope="module")
def meetings(duck):
    return [
        row
        for row in records(run_sql_statement(duck, "h2h_master"))
        if row.team != row.opponent
    ]


@for_job(clubs.team_attack_defence_ratings)
def test_attack_and_defence_ratings(job, result_of, meetings):
    games = defaultdict(list)
    for m in meetings:
        if (
            None not in (m.goals_for, m.goals_against)
            and min(m.goals_for, m.goals_against) >= 0
        ):
            games[m.team].append((m.opponent, m.goals_for, m.goals_against))
            games[m.opponent].append((m.team, m.goals_against, m.goals_for))
    scored = {club: sum(game[1] for game in played) for club, played in games.items()}
    conceded = {club: sum(game[2] for game in played) for club, played in games.items()}
    avg_goals = sum(scored.values()) / sum(map(len, games.values()))

    def fit(goals, opponent_ratings):
        exposure = {
            club: sum(opponent_ratings[game[0]] for game in played)
            for club, played in games.items()
        }
        return {
            club: (avg_goals + goals[club]) / (avg_goals * (1 + exposure[club]))
            for club in games
        }

    defence = dict.fromkeys(games, 1.0)
    for _ in range(20):
        attack = fit(scored, defence)
        defence = fit(conceded, attack)
    expected = [
        (c, len(games[c]), scored[c], conceded[c], attack[c], defence[c]) for c in games
    ]
    assert_same_rows(result_of(job), expected)


@for_job(clubs.fixture_goal_forecast)
def test_goal_forecasts_are_derived_from_ratings(job, result_of, duck):
    club_ratings = records(result_of(clubs.team_attack_defence_ratings))
    avg_goals = sum(club.scored for club in club_ratings) / sum(
        club.meetings for club in club_ratings
    )
    attack, defence = (
        {c.team: vars(c)[name] for c in club_ratings} for name in ("attack", "defence")
    )
    scraped_at = {
        row.row_id: row.scraped_at
        for row in records(run_sql_statement(duck, "typed_fixture_rows"))
    }
    expected = []
    for f in records(run_sql_statement(duck, "fixtures_master")):
        is_unplayed = f.home_goals is None and f.away_goals is None
        if is_unplayed and f.match_date and f.match_date >= scraped_at[f.row_id].date():
            home_xg = avg_goals * attack.get(f.home, 1) * defence.get(f.away, 1)
            away_xg = avg_goals * attack.get(f.away, 1) * defence.get(f.home, 1)
            forecast = home_xg, away_xg, math.exp(-away_xg), math.exp(-home_xg)
            expected.append(
                (f.row_id, f.league_id, f.match_date, f.home, f.away, *forecast)
            )
    assert expected
    assert_same_rows(result_of(job), expected)


@for_job(clubs.team_elo_ratings)
def test_elo_ratings(job, result_of, meetings):
    games_by_month = defaultdict(lambda: defaultdict(list))
    for m in meetings:
        if (score := {"W": 1, "D": 0.5, "L": 0}.get(m.result)) is not None:
            games_by_month[m.match_date.replace(day=1)][m.team].append(
                (m.opponent, score)
            )
            games_by_month[m.match_date.replace(day=1)][m.opponent].append(
                (m.team, 1 - score)
            )
    rating, expected = defaultdict(lambda: 1500.0), []
    for month in sorted(games_by_month):
        prev_rating = rating.copy()
        for club, games in games_by_month[month].items():
            rating[club] += 32 * mean(
                score
                - 1 / (1 + 10 ** ((prev_rating[opponent] - prev_rating[club]) / 400))
                for opponent, score in games
            )
            expected.append((club, month, len(games), prev_rating[club], rating[club]))
    assert_same_rows(result_of(job), expected)


def test_ratings_are_independent_of_hot_key_splitting(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (team, f"Club {i}", None, None, float(i % 4), float(i % 3))
        for i in range(30)
        for team in ("Everywhere", f"Club {i + 1}")
    ]
    meetings_df = make_df(session, MEETINGS_SCHEMA, rows)
    split_df, unsplit_df = (
        ratings.fit_attack_and_defence(meetings_df, 2, chunk_size)
        for chunk_size in (4, 100)
    )
    assert unsplit_df.count() == 32
    assert_same_rows(split_df, unsplit_df)


def test_ratings_are_empty_without_goals_or_results(spark):
    goalless_df = make_df(
        spark, MEETINGS_SCHEMA, [("Reds", "Blues", None, None, 0.0, 0.0)]
    )
    assert ratings.fit_attack_and_defence(goalless_df).isEmpty()
    assert ratings.compute_monthly_elo(goalless_df).isEmpty()


@for_job(linking.player_identity_groups)
def test_identity_groups(job, result_of, duck):
    groups, ids_by_alias = {}, defaultdict(set)
    for row in records(run_sql_statement(duck, "player_match_load")):
        groups[row.player_id] = {row.player_id}
        decomposed = unicodedata.normalize(
            "NFD", (row.player_name or "").split("\\")[0]
        )
        tokens = (
            "".join(c for c in decomposed if not unicodedata.combining(c))
            .lower()
            .split()
        )
        if tokens and row.team is not None:
            ids_by_alias[row.team, *tokens].add(row.player_id)
    for ids in ids_by_alias.values():
        merged = set().union(*(groups[player_id] for player_id in ids))
        groups |= dict.fromkeys(merged, merged)
    assert max(map(len, groups.values())) > 2
    expected = [
        (player_id, min(group), len(group)) for player_id, group in groups.items()
    ]
    assert_same_rows(result_of(job), expected)


def test_club_aliases_merge_spelling_variants_but_not_similar_names(spark):
    expected = {
        "Atlético Sur": "Atlético Sur",
        "ATLETICO  SUR ": "Atlético Sur",
        "Atlético Sur FC": "Atlético Sur",
        "es Atlético Sur": "Atlético Sur",
        "Atlético Sol": "Atlético Sol",
        "de Graaf": "de Graaf",
        "DE GRAAF": "de Graaf",
        "de Graaf FC": "de Graaf",
        "Graaf": "Graaf",
        "FC Graaf": "FC Graaf",
        "New Town": "New Town",
        "New Town FC": "New Town",
        "el Graaf": "el Graaf",
        "?": "?",
        "-": "-",
    }

    def make_names_df(*names):
        return make_df(spark, "name string", [(name,) for name in names])

    aliases_df = identities.build_club_aliases(
        make_names_df("Atlético Sur", "de Graaf", "Graaf"),
        {
            "stats": make_names_df(*expected, "New Town FC", "New Town FC", None),
            "logs": make_names_df("New Town", "Graaf", "el Graaf"),
        },
    )
    assert_same_rows(aliases_df.select("alias", "team"), expected.items())


@for_job(linking.team_alias_resolution)
def test_aliases_match_player_squads_to_fixture_teams(job, result_of, duck):
    canonical = {row.alias: row.team for row in records(result_of(job))}
    assert all(canonical[team] == team for team in canonical.values())
    squads = {
        row.squad for row in records(run_sql_statement(duck, "player_season_master"))
    } - {None}
    home_teams = {
        row.home for row in records(run_sql_statement(duck, "fixtures_master"))
    } - {None}
    assert squads - home_teams
    assert {canonical[squad] for squad in squads} <= {
        canonical[team] for team in home_teams
    }


@for_job(linking.player_h2h_features_resolved)
def test_name_resolution_strictly_extends_h2h_coverage(job, result_of, duck):
    exact = records(run_sql_statement(duck, "player_h2h_features"))
    resolved = records(result_of(job))
    assert sorted(row.stat_id for row in resolved) == sorted(
        row.stat_id for row in exact
    )

    def get_ids_with_history(rows):
        return {row.stat_id for row in rows if row.home_avg_goals > 0}

    assert get_ids_with_history(exact) < get_ids_with_history(resolved)


@for_job(matches.approx_collection_coverage)
def test_coverage_estimates(job, result_of, data_dir):
    groups = defaultdict(list)
    for row in read_raw_rows(data_dir, "player_matches"):
        month = f"{row.match_date:%Y-%m}"
        for period in [("month", month), ("season", row.season), ("all", "all")]:
            groups[period].append(row)
    estimates = {(row.level, row.period): row for row in records(result_of(job))}
    assert estimates.keys() == groups.keys()
    for period, rows in groups.items():
        players = {row.player_id for row in rows}
        teams = {row.team for row in rows} - {None}
        assert estimates[period].row_count == len(rows)
        assert estimates[period].players == pytest.approx(len(players), rel=0.05, abs=2)
        assert estimates[period].teams == pytest.approx(len(teams), rel=0.05, abs=2)


@for_job(seasons.approx_rate_quantiles)
def test_quantile_estimates(job, result_of, duck):
    groups = defaultdict(list)
    for row in records(run_sql_statement(duck, "player_features")):
        for metric in ("xg_p90", "xag_p90", "sca_p90", "touches_p90"):
            if (row.minutes or 0) > 90:
                groups[row.season, row.position, metric].append(getattr(row, metric))
    assert result_of(job).num_rows == len(groups)
    for row in records(result_of(job)):
        values = sorted(groups[row.season, row.position, row.metric])
        assert row.players == len(values)
        tolerance = 0.005 * len(values) + 1
        for quantile, estimate in [
            (0.1, row.p10),
            (0.5, row.p50),
            (0.9, row.p90),
            (0.99, row.p99),
        ]:
            min_rank = bisect_left(values, estimate) + 1
            max_rank = bisect_right(values, estimate)
            assert (
                estimate in values
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
