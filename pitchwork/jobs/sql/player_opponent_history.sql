-- Uses: player_match_load
SELECT m.player_id, m.match_date, m.opponent, count(e.player_id) AS earlier_matches,
       coalesce(sum(e.minutes), 0)::BIGINT AS earlier_minutes,
       coalesce(sum(e.goals), 0)::BIGINT AS earlier_goals,
       coalesce(sum(e.assists), 0)::BIGINT AS earlier_assists, avg(e.rating) AS mean_rating
FROM player_match_load AS m
LEFT JOIN player_match_load AS e
  ON e.player_id = m.player_id AND e.opponent = m.opponent AND e.match_date < m.match_date
GROUP BY ALL
