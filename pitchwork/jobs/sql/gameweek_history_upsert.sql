-- Uses: history_entries
SELECT player_id, fixture, fetch_id, round, kickoff_time, minutes, bonus, total_points,
       count(DISTINCT fetch_id) OVER w AS fetch_count,
       count(DISTINCT total_points) OVER w > 1 AS points_revised
FROM history_entries
WHERE fixture IS NOT NULL
WINDOW w AS (PARTITION BY player_id, fixture)
QUALIFY row_number() OVER (w ORDER BY fetched_at DESC, fetch_id DESC, entry_no DESC) = 1
