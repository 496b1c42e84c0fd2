-- Uses: gameweek_history
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY kickoff_time, entry_no) AS n
    FROM gameweek_history WHERE kickoff_time IS NOT NULL AND total_points IS NOT NULL
)
SELECT g.player_id, g.entry_no, g.kickoff_time, g.total_points,
       (count(*) FILTER (e.n >= g.n - 5))::INTEGER AS form_matches,
       avg(e.total_points) FILTER (e.n >= g.n - 5) AS form_points,
       avg(e.minutes) FILTER (e.n >= g.n - 5) AS form_minutes,
       avg(e.expected_goals) FILTER (e.n >= g.n - 5) AS form_xg,
       coalesce(sum(e.total_points), 0)::BIGINT AS points_before
FROM numbered AS g
LEFT JOIN numbered AS e ON e.player_id = g.player_id AND e.n < g.n
GROUP BY g.player_id, g.entry_no, g.kickoff_time, g.total_points
