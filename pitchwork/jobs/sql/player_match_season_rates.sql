-- Uses: player_match_load
WITH totals AS (
    SELECT season, team, player_id, count(*) AS matches,
           coalesce(sum(minutes), 0)::BIGINT AS minutes, coalesce(sum(goals), 0)::BIGINT AS goals,
           coalesce(sum(assists), 0)::BIGINT AS assists,
           coalesce(sum(xg), 0) AS xg, coalesce(sum(xa), 0) AS xa, avg(rating) AS mean_rating,
           sum(TRY_CAST(regexp_extract(acc_passes, '^ *(\d+)/(\d+)', 1) AS DOUBLE)) AS completed,
           sum(TRY_CAST(regexp_extract(acc_passes, '^ *(\d+)/(\d+)', 2) AS DOUBLE)) AS attempted
    FROM player_match_load WHERE team IS NOT NULL GROUP BY season, team, player_id
)
SELECT * EXCLUDE (mean_rating, completed, attempted),
       if(minutes > 0, 90 * xg / minutes, 0) AS xg_p90,
       if(minutes > 0, 90 * xa / minutes, 0) AS xa_p90,
       mean_rating, completed / nullif(attempted, 0) AS pass_completion,
       xg / nullif(sum(xg) OVER (PARTITION BY season, team), 0) AS team_xg_share
FROM totals
