-- Uses: player_features, training_column_template
WITH latest AS (
    SELECT * FROM player_features WHERE season = (SELECT max(season) FROM player_features)
), offered AS (
    SELECT stat_id, column_name, value
    FROM latest UNPIVOT (value FOR column_name IN (
        xg_p90, xag_p90, gls_minus_xg, ast_minus_xag, starts, minutes, nineties, crdy, crdr))
    UNION ALL SELECT stat_id, 'squad_' || squad, 1 FROM latest
    UNION ALL SELECT stat_id, 'position_' || position, 1 FROM latest
)
SELECT stat_id, column_no, column_name, value::FLOAT AS value
FROM offered JOIN training_column_template USING (column_name)
WHERE offered.value <> 0
