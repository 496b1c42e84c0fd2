-- Uses: player_directory, fixture_sides, typed_fixture_rows
SELECT player_id, full_name, team_name, row_id, s.match_date, side, opponent,
       matches_played, win_share, avg_goals
FROM fixture_sides AS s
JOIN typed_fixture_rows AS f USING (row_id)
JOIN player_directory AS d ON d.league_id = f.league_id AND team_name = squad
WHERE home_goals IS NULL AND away_goals IS NULL
  AND s.match_date >= make_timestamp(epoch_us(scraped_at))::DATE
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY s.match_date, row_id, side DESC) = 1
