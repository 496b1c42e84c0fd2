-- The valid fetches, marking the newest of each league or player.
-- Uses: fetch_outcomes
SELECT source, fetch_id, owner, fetched_at, TRY_CAST(body AS JSON) AS reply,
       row_number() OVER (
           PARTITION BY source, owner ORDER BY fetched_at DESC, fetch_id DESC) = 1 AS is_newest
FROM fetch_outcomes
WHERE outcome = 'valid'
