-- Uses: fixtures_master, h2h_master
SELECT row_id, f.season, f.match_date, home, away, count(team) AS matches_played,
       count(*) FILTER (team = home AND result = 'W' OR opponent = home AND result = 'L')
           / greatest(matches_played, 1) AS home_win_share,
       if(matches_played = 0, 0, avg(if(team = home, goals_for, goals_against))) AS home_avg_goals,
       count(*) FILTER (team = away AND result = 'W' OR opponent = away AND result = 'L')
           / greatest(matches_played, 1) AS away_win_share,
       if(matches_played = 0, 0, avg(if(team = away, goals_for, goals_against))) AS away_avg_goals
FROM fixtures_master AS f
LEFT JOIN h2h_master AS m
  ON list_sort([home, away]) = list_sort([team, opponent]) AND m.match_date < f.match_date
GROUP BY row_id, f.season, f.match_date, home, away
