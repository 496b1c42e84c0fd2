-- Uses: fixtures_master
WITH results AS (
    SELECT * FROM fixtures_master
    WHERE home IS NOT NULL AND away IS NOT NULL AND home_goals + away_goals IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY league_id, season, home, away, match_date)
), games AS (
    SELECT league_id, season, home AS team, home_goals AS scored, away_goals AS conceded,
           home_xg AS created, away_xg AS allowed
    FROM results
    UNION ALL
    SELECT league_id, season, away, away_goals, home_goals, away_xg, home_xg FROM results
), totals AS (
    SELECT league_id, season, team, count(*) AS played,
           count(*) FILTER (scored > conceded) AS wins,
           count(*) FILTER (scored = conceded) AS draws,
           count(*) FILTER (scored < conceded) AS losses, 3 * wins + draws AS points,
           sum(scored) AS goals_for, sum(conceded) AS goals_against,
           sum(created) AS xg_for, sum(allowed) AS xg_against
    FROM games GROUP BY league_id, season, team
)
SELECT league_id, season, team,
       (rank() OVER (PARTITION BY league_id, season
                     ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC)
       )::INTEGER AS table_rank,
       * EXCLUDE (league_id, season, team)
FROM totals
