-- Uses: listed_players
WITH observed AS (
    SELECT * FROM listed_players
    QUALIFY row_number() OVER (
        PARTITION BY player_id, fetched_at ORDER BY fetch_id DESC, entry_no) = 1
), changes AS (
    SELECT * FROM observed
    WINDOW w AS (PARTITION BY player_id ORDER BY fetched_at)
    QUALIFY team_name IS DISTINCT FROM lag(team_name) OVER w
         OR price IS DISTINCT FROM lag(price) OVER w
)
SELECT player_id, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY player_id ORDER BY fetched_at) AS valid_to,
       team_name, price
FROM changes
