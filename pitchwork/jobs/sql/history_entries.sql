-- The entries of every valid history reply.
-- Uses: valid_fetches
WITH listed AS (
    SELECT fetch_id, fetched_at, is_newest, owner AS player_id,
           generate_subscripts(json_extract(reply, '$.history[*]'), 1)::INTEGER AS entry_no,
           unnest(json_extract(reply, '$.history[*]')) AS entry
    FROM valid_fetches WHERE source = 'api_histories'
)
SELECT * EXCLUDE (entry),
       unnest(json_transform(entry, '{
           "fixture": "BIGINT", "round": "BIGINT", "kickoff_time": "TIMESTAMPTZ",
           "opponent_team": "BIGINT", "was_home": "BOOLEAN", "minutes": "BIGINT",
           "goals_scored": "BIGINT", "assists": "BIGINT", "yellow_cards": "BIGINT",
           "red_cards": "BIGINT", "bonus": "BIGINT", "total_points": "BIGINT",
           "expected_goals": "DOUBLE", "tackles": "BIGINT"}'))
FROM listed
