-- Uses: ranked_stat_rows, stat_cells
SELECT season, kind, figure AS column_name, count(*) AS row_count, count(cell) AS filled_count,
       count(number) AS number_count, min(number) AS min_value, max(number) AS max_value,
       filled_count = 0 AS is_empty
FROM stat_cells
WHERE row_id IN (SELECT row_id FROM ranked_stat_rows)
GROUP BY season, kind, figure
