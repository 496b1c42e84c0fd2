-- Uses: player_features
WITH margins AS (
    SELECT *, round(gls_minus_xg, 6) AS margin, if(margin > 0, 'over', 'under') AS direction
    FROM player_features WHERE minutes > 90 AND margin <> 0
)
SELECT season, position, direction,
       (row_number() OVER (PARTITION BY season, position, direction
                           ORDER BY abs(margin) DESC, stat_id))::INTEGER AS margin_rank,
       stat_id, player, squad, gls, xg, margin
FROM margins
QUALIFY margin_rank <= 20
