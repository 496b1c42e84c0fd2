-- Uses: player_season_master, player_match_load
WITH folded AS (
    SELECT spelling,
           trim(regexp_replace(lower(strip_accents(split_part(spelling, '\', 1))),
                               '[\s\p{Z}]+', ' ', 'g')) AS name
    FROM (SELECT player AS spelling FROM season_stats UNION SELECT player_name FROM player_matches)
),
in_tables AS (
    SELECT season, squad AS team, name, sum(minutes) AS table_minutes, sum(gls) AS table_goals
    FROM player_season_master JOIN folded ON spelling = player
    GROUP BY ALL
),
in_matches AS (
    SELECT season, team, name,
           sum(minutes)::BIGINT AS match_minutes, sum(goals)::BIGINT AS match_goals
    FROM player_match_load JOIN folded ON spelling = player_name
    GROUP BY ALL
)
SELECT *,
       CASE WHEN in_matches.season IS NULL THEN 'no_matches'
            WHEN in_tables.season IS NULL THEN 'no_table_row'
            WHEN table_minutes IS NOT DISTINCT FROM match_minutes
             AND table_goals IS NOT DISTINCT FROM match_goals THEN 'agrees'
            ELSE 'differs' END AS status
FROM in_tables FULL JOIN in_matches USING (season, team, name)
WHERE team IS NOT NULL
