SELECT player_id, match_date,
       * EXCLUDE (player_id, match_date)
         REPLACE (if(isfinite(rating), rating, NULL) AS rating,
                  if(isfinite(xg), xg, NULL) AS xg, if(isfinite(xa), xa, NULL) AS xa)
FROM player_matches
QUALIFY row_number() OVER (PARTITION BY player_id, match_date ORDER BY landed_at DESC) = 1
