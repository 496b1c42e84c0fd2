-- Uses: h2h_master
WITH met AS (
    SELECT *, least(team, opponent) AS team_a, greatest(team, opponent) AS team_b,
           CASE result WHEN 'W' THEN team WHEN 'L' THEN opponent END AS winner
    FROM h2h_master WHERE team <> opponent
)
SELECT team_a, team_b, count(*) AS meetings, count(*) FILTER (winner = team_a) AS wins_a,
       count(*) FILTER (winner = team_b) AS wins_b, count(*) FILTER (result = 'D') AS draws,
       max(match_date) FILTER (result IN ('W', 'D', 'L')) AS last_result_date
FROM met
GROUP BY team_a, team_b
