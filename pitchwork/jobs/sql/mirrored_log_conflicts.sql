-- Uses: meeting_reports
SELECT team_a, team_b, match_date, count(*) AS reports,
       count(DISTINCT CASE result WHEN 'W' THEN [team] WHEN 'L' THEN [opponent] WHEN 'D' THEN []
                      END) > 1 AS result_conflict,
       count(DISTINCT if(team = team_a, goals_for, goals_against)) > 1
       OR count(DISTINCT if(team = team_b, goals_for, goals_against)) > 1 AS goals_conflict
FROM meeting_reports
WHERE team <> opponent
GROUP BY team_a, team_b, match_date
HAVING result_conflict OR goals_conflict
