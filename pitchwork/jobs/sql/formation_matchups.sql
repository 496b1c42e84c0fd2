-- Uses: player_match_load
SELECT coalesce(team_formation, 'N/A') AS team_formation,
       coalesce(opponent_formation, 'N/A') AS opponent_formation, count(*) AS appearances,
       count(DISTINCT (team, opponent, match_date)) AS team_matches,
       coalesce(sum(goals), 0) / team_matches AS goals_per_match,
       coalesce(sum(shots), 0) / team_matches AS shots_per_match,
       coalesce(sum(xg), 0) / team_matches AS xg_per_match, avg(rating) AS mean_rating
FROM player_match_load
WHERE team IS NOT NULL AND opponent IS NOT NULL
GROUP BY 1, 2
