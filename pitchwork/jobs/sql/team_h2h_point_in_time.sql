-- Uses: fixture_sides
SELECT f.row_id, f.side, f.season, f.squad, f.match_date, count(e.row_id) AS earlier_fixtures,
       coalesce(avg(e.win_share), 0) AS mean_win_share,
       coalesce(avg(e.avg_goals), 0) AS mean_avg_goals
FROM fixture_sides AS f
LEFT JOIN fixture_sides AS e
  ON e.season = f.season AND e.side = f.side AND e.squad = f.squad AND e.match_date < f.match_date
WHERE f.match_date IS NOT NULL
GROUP BY ALL
