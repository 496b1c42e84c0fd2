-- Each fixture from the side of each of its named clubs.
-- Uses: fixture_h2h_history
SELECT row_id, 'home' AS side, season, home AS squad, away AS opponent, match_date,
       matches_played, home_win_share AS win_share, home_avg_goals AS avg_goals
FROM fixture_h2h_history WHERE home IS NOT NULL
UNION ALL
SELECT row_id, 'away', season, away, home, match_date,
       matches_played, away_win_share, away_avg_goals
FROM fixture_h2h_history WHERE away IS NOT NULL
