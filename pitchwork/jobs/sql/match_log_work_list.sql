WITH wanted AS (
    SELECT team, arg_max(squad_id, entry_id) AS squad_id, arg_max(slug, entry_id) AS slug,
           unnest(['2023-2024', '2024-2025']) AS season
    FROM squads GROUP BY team
), named AS (
    SELECT team, season, squad_id,
           replace(team, ' ', '_') || '_' || season || '_h2h.csv' AS file_name,
           'https://stats.example/en/squads/' || squad_id || '/'
           || if(season = '2024-2025', '', season || '/')
           || 'matchlogs/all_comps/' || slug || '-Match-Logs-All-Competitions' AS url
    FROM wanted
)
SELECT * FROM named
WHERE file_name NOT IN (SELECT file_name FROM saved_files WHERE folder = 'h2h')
