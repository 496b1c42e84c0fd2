-- Uses: cell_numbers
SELECT row_id, rk, player, number IS NULL AS rank_not_number,
       coalesce(rk ILIKE '%rk%' OR rk ILIKE '%player%', false) AS rank_is_header,
       coalesce(player LIKE '%Player%', false) AS name_has_player, player IS NULL AS name_missing
FROM season_stats LEFT JOIN cell_numbers ON cell = rk
WHERE rank_not_number OR rank_is_header OR name_has_player OR name_missing
