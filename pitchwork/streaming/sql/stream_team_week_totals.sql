-- Uses: player_match_load
SELECT team, date_trunc('week', match_date)::DATE AS week_start, count(*) AS appearances,
       coalesce(sum(minutes), 0)::BIGINT AS minutes, coalesce(sum(goals), 0)::BIGINT AS goals,
       coalesce(sum(shots), 0)::BIGINT AS shots, coalesce(sum(xg), 0) AS xg
FROM player_match_load
WHERE team IS NOT NULL
GROUP BY team, week_start
