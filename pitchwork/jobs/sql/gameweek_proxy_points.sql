-- Uses: gameweek_history, player_directory
SELECT player_id, entry_no, coalesce(d.position, 'Unknown') AS position, total_points,
       CASE WHEN minutes >= 60 THEN 2 WHEN minutes > 0 THEN 1 ELSE 0 END
       + coalesce(goals_scored, 0) * CASE WHEN d.position = 'FWD' THEN 4
                                          WHEN d.position = 'MID' THEN 5
                                          WHEN d.position IN ('DEF', 'GK', 'GKP') THEN 6
                                          ELSE 0 END
       + 3 * coalesce(assists, 0) - coalesce(yellow_cards, 0) - 3 * coalesce(red_cards, 0)
           AS proxy_points,
       total_points - proxy_points AS unexplained_points
FROM gameweek_history LEFT JOIN player_directory AS d USING (player_id)
