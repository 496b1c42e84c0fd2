-- Uses: fixture_sides, h2h_master
WITH decided AS (
    SELECT * FROM h2h_master WHERE team <> opponent AND result IN ('W', 'D', 'L')
), games AS (
    SELECT team, opponent, match_date, goals_for, goals_against,
           CASE result WHEN 'W' THEN 3 WHEN 'D' THEN 1 ELSE 0 END AS points
    FROM decided
    UNION ALL
    SELECT opponent, team, match_date, goals_against, goals_for,
           CASE result WHEN 'L' THEN 3 WHEN 'D' THEN 1 ELSE 0 END
    FROM decided
), recent AS (
    SELECT row_id, side, squad, points, goals_for, goals_against
    FROM fixture_sides AS f
    LEFT JOIN games AS g ON team = squad AND g.match_date < f.match_date
    QUALIFY row_number() OVER (
        PARTITION BY row_id, side ORDER BY g.match_date DESC, g.opponent) <= 5
)
SELECT row_id, side, squad, count(points)::INTEGER AS matches,
       coalesce(sum(points), 0)::INTEGER AS points, coalesce(sum(goals_for), 0) AS goals_for,
       coalesce(sum(goals_against), 0) AS goals_against
FROM recent
GROUP BY row_id, side, squad
