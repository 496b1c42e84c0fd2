-- Uses: player_season_master, player_features, team_season_h2h
SELECT stat_id, season, player, squad, position, starts, minutes, minutes / 90 AS nineties,
       gls, ast, crdy, crdr,
       if(minutes > 0, xg / (minutes / 90), 0) AS xg_p90,
       if(minutes > 0, xag / (minutes / 90), 0) AS xag_p90,
       gls - xg AS gls_minus_xg, ast - xag AS ast_minus_xag,
       coalesce(COLUMNS('^(home|away)_.*'), 0)
FROM player_season_master
JOIN (SELECT stat_id, position FROM player_features) USING (stat_id)
LEFT JOIN team_season_h2h USING (season, squad)
