-- Every fetch of the game's API with its outcome; `owner` is the league or the player.
SELECT *,
       CASE WHEN status = 200 AND json_valid(body) AND regexp_matches(body, '^\s*\{') THEN 'valid'
            WHEN status = 200 THEN 'malformed'
            WHEN status = 429 THEN 'throttled'
            ELSE 'failed' END AS outcome
FROM (
    SELECT 'api_snapshots' AS source, fetch_id, league_id AS owner, fetched_at, status, body
    FROM api_snapshots
    UNION ALL
    SELECT 'api_histories', fetch_id, player_id, fetched_at, status, body FROM api_histories
)
