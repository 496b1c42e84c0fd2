-- Uses: stat_cells, cell_numbers, cell_dates
WITH cells AS (
    SELECT 'season_stats' AS table_name, figure AS column_name, cell AS raw_value FROM stat_cells
    UNION ALL
    SELECT 'fixture_rows', name, cell
    FROM fixture_rows UNPIVOT (cell FOR name IN (wk, home_xg, away_xg, match_date, score))
    UNION ALL
    SELECT 'match_logs', name, cell
    FROM match_logs UNPIVOT (cell FOR name IN (goals_for, goals_against, match_date))
)
SELECT table_name, column_name, raw_value, count(*) AS cell_count
FROM cells
WHERE raw_value IS NOT NULL AND (
    CASE column_name
        WHEN 'match_date' THEN raw_value IN (SELECT cell FROM cell_dates)
        WHEN 'score'
        THEN regexp_split_to_array(raw_value, '[-–]')[1] IN (SELECT cell FROM cell_numbers)
         AND regexp_split_to_array(raw_value, '[-–]')[2] IN (SELECT cell FROM cell_numbers)
        ELSE raw_value IN (SELECT cell FROM cell_numbers)
    END) IS NOT TRUE
GROUP BY ALL
