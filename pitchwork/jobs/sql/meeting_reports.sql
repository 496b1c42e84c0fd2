-- The distinct log lines that report a meeting, typed.
-- Uses: cell_numbers, cell_dates
WITH named AS (
    SELECT DISTINCT *,
           regexp_extract(string_split(path, '/')[-1], '^(.+)_([^_]+)_h2h\.csv$',
                          ['team', 'season']) AS file
    FROM match_logs
)
SELECT replace(file.team, '_', ' ') AS team, opponent, day AS match_date, file.season AS season,
       competition, nullif(left(result, 1), '') AS result,
       scored.number AS goals_for, conceded.number AS goals_against, path, line_no, landed_at,
       least(team, opponent) AS team_a, greatest(team, opponent) AS team_b
FROM named
JOIN cell_dates ON cell_dates.cell = named.match_date
LEFT JOIN cell_numbers AS scored ON scored.cell = named.goals_for
LEFT JOIN cell_numbers AS conceded ON conceded.cell = named.goals_against
WHERE file.team <> '' AND opponent IS NOT NULL
