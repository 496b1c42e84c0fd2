-- Uses: meeting_reports
SELECT team, opponent, match_date, season, competition, result, goals_for, goals_against
FROM meeting_reports
QUALIFY row_number() OVER (
    PARTITION BY team_a, team_b, match_date ORDER BY season, path, line_no) = 1
