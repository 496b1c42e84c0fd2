-- Uses: player_directory
WITH named AS (
    SELECT player_id, full_name,
           replace('player_' || player_id || '_' || full_name || '.csv', ' ', '_') AS file_name,
           'https://scores.example/search/results?q=' || replace(full_name, ' ', '+') AS scores_url,
           'https://facts.example/search?q=' || replace(full_name, ' ', '+') AS facts_url
    FROM player_directory
)
SELECT * FROM named
WHERE file_name NOT IN (SELECT file_name FROM saved_files WHERE folder = 'players')
