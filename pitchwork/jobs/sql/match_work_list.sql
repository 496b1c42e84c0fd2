-- Uses: fixtures_master
WITH named AS (
    SELECT DISTINCT match_date, home, away,
           replace(match_date || '_' || home || '_vs_' || away || '.csv', ' ', '_') AS file_name,
           'https://scores.example/search/results?q='
           || replace(home || '+' || away, ' ', '+') AS search_url
    FROM fixtures_master WHERE season = '2024-2025' AND home_goals IS NOT NULL
)
SELECT * FROM named
WHERE file_name IS NOT NULL
  AND file_name NOT IN (SELECT file_name FROM saved_files WHERE folder = 'matches')
