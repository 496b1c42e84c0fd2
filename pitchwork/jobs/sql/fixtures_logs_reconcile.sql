-- Uses: fixtures_master, h2h_master
SELECT row_id, f.match_date, home, away, home_goals, away_goals,
       if(team = home, goals_for, goals_against) AS log_home_goals,
       if(team = home, goals_against, goals_for) AS log_away_goals,
       CASE WHEN team IS NULL THEN 'not_logged'
            WHEN goals_for + goals_against IS NULL THEN 'no_log_score'
            WHEN log_home_goals = home_goals AND log_away_goals = away_goals THEN 'agrees'
            ELSE 'differs' END AS status
FROM fixtures_master AS f
LEFT JOIN h2h_master AS m
  ON list_sort([home, away]) = list_sort([team, opponent]) AND m.match_date = f.match_date
WHERE f.match_date IS NOT NULL AND home || away IS NOT NULL AND home_goals + away_goals IS NOT NULL
