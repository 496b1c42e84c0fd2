-- Uses: player_season_master
WITH filled AS (
    SELECT stat_id, season, player, squad, pos, starts, crdy, crdr,
           coalesce(COLUMNS('^(minutes|gls|ast|xg|npxg|xag|sca|gca|touches)$'), 0)
    FROM player_season_master
)
SELECT stat_id, season, player, squad,
       CASE WHEN pos LIKE '%FW%' THEN 'FWD' WHEN pos LIKE '%MF%' THEN 'MID'
            WHEN pos LIKE '%DF%' THEN 'DEF' ELSE 'GK' END AS position,
       starts, nullif(filled.minutes, 0) AS minutes, filled.minutes / 90 AS nineties,
       gls, ast, crdy, crdr, xg, npxg, xag, sca, gca, touches,
       if(nineties = 0, 0, xg / nineties) AS xg_p90,
       if(nineties = 0, 0, xag / nineties) AS xag_p90,
       if(nineties = 0, 0, sca / nineties) AS sca_p90,
       if(nineties = 0, 0, touches / nineties) AS touches_p90,
       gls - xg AS gls_minus_xg, ast - xag AS ast_minus_xag
FROM filled
