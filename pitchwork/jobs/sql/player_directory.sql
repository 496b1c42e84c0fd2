-- Uses: listed_players
SELECT player_id, league_id, first_name, second_name,
       concat_ws(' ', first_name, second_name) AS full_name, team_name, position,
       price AS current_price
FROM listed_players
WHERE is_newest
QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY league_id, entry_no) = 1
