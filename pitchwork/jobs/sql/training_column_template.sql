-- Uses: player_features
WITH finished AS (
    SELECT * FROM player_features
    WHERE minutes > 90 AND season < (SELECT max(season) FROM player_features)
), inputs AS (
    SELECT unnest(range(9)) AS part,
           unnest(['xg_p90', 'xag_p90', 'gls_minus_xg', 'ast_minus_xag', 'starts', 'minutes',
                   'nineties', 'crdy', 'crdr']) AS source_column,
           NULL AS category
    UNION SELECT 9, 'squad', squad FROM finished WHERE squad > (SELECT min(squad) FROM finished)
    UNION SELECT 10, 'position', position FROM finished
          WHERE position > (SELECT min(position) FROM finished)
)
SELECT row_number() OVER (ORDER BY part, category) AS column_no,
       concat_ws('_', source_column, category) AS column_name, source_column, category
FROM inputs
