-- Uses: fixture_h2h_history
SELECT *
FROM (
    SELECT season, home AS squad, avg(home_win_share) AS home_win_share,
           avg(home_avg_goals) AS home_avg_goals
    FROM fixture_h2h_history GROUP BY season, home
)
JOIN (
    SELECT season, away AS squad, avg(away_win_share) AS away_win_share,
           avg(away_avg_goals) AS away_avg_goals
    FROM fixture_h2h_history GROUP BY season, away
) USING (season, squad)
