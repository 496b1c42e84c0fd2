-- Uses: gameweek_history, player_directory
WITH counted AS (
    SELECT * FROM gameweek_history WHERE fixture IS NOT NULL
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY player_id, fixture)
), totals AS (
    SELECT player_id, coalesce(sum(total_points), 0)::BIGINT AS total_points,
           sum(minutes)::BIGINT AS minutes
    FROM counted GROUP BY player_id
)
SELECT league_id,
       (row_number() OVER (PARTITION BY league_id
                           ORDER BY round(total_points / current_price, 6) DESC, player_id)
       )::INTEGER AS value_rank,
       player_id, full_name, position, current_price, total_points, minutes,
       total_points / current_price AS points_per_price
FROM player_directory JOIN totals USING (player_id)
WHERE current_price > 0 AND minutes > 90
QUALIFY value_rank <= 20
