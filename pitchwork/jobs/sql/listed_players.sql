-- The players that each valid snapshot lists.
-- Uses: valid_fetches
WITH listed AS (
    SELECT fetch_id, owner AS league_id, fetched_at, is_newest,
           json_extract(reply, '$.teams[*]') AS teams,
           json_extract(reply, '$.element_types[*]') AS positions,
           unnest(json_extract(reply, '$.elements[*]')) AS element,
           generate_subscripts(json_extract(reply, '$.elements[*]'), 1) AS entry_no
    FROM valid_fetches WHERE source = 'api_snapshots'
)
SELECT fetch_id, league_id, fetched_at, is_newest, entry_no,
       (element ->> 'id')::BIGINT AS player_id,
       element ->> 'first_name' AS first_name, element ->> 'second_name' AS second_name,
       coalesce([team ->> 'name' FOR team IN teams
                 IF (team ->> 'code') = (element ->> 'team_code')][-1], 'Unknown') AS team_name,
       coalesce([kind ->> 'singular_name_short' FOR kind IN positions
                 IF (kind ->> 'id') = (element ->> 'element_type')][-1], 'Unknown') AS position,
       (element ->> 'now_cost')::BIGINT / 10 AS price
FROM listed
WHERE player_id IS NOT NULL
