-- Uses: player_season_master, fixtures_master, h2h_master
WITH counts AS (
    SELECT season, team, coalesce(COLUMNS('_rows$|_fixtures$|^meetings$'), 0)
    FROM (SELECT season, squad AS team, count(*) AS player_rows
          FROM player_season_master GROUP BY ALL)
    FULL JOIN (SELECT season, home AS team, count(*) AS home_fixtures
               FROM fixtures_master GROUP BY ALL) USING (season, team)
    FULL JOIN (SELECT season, away AS team, count(*) AS away_fixtures
               FROM fixtures_master GROUP BY ALL) USING (season, team)
    FULL JOIN (SELECT season, team, count(*) AS meetings
               FROM (SELECT season, team FROM h2h_master
                     UNION ALL SELECT season, opponent FROM h2h_master WHERE opponent <> team)
               GROUP BY ALL) USING (season, team)
)
SELECT *, team IN (SELECT team FROM squads) AS in_squads,
       least(player_rows, home_fixtures, away_fixtures, meetings) > 0 AS covered
FROM counts
WHERE team IS NOT NULL
