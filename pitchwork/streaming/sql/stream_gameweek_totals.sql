-- Uses: valid_fetches, gameweek_history
SELECT owner AS player_id, fetch_id, fetched_at, count(entry_no) AS entries,
       coalesce(sum(minutes), 0)::BIGINT AS minutes,
       coalesce(sum(goals_scored), 0)::BIGINT AS goals_scored,
       coalesce(sum(assists), 0)::BIGINT AS assists,
       coalesce(sum(total_points), 0)::BIGINT AS total_points
FROM valid_fetches LEFT JOIN gameweek_history AS g ON g.player_id = owner
WHERE source = 'api_histories' AND is_newest
GROUP BY owner, fetch_id, fetched_at
