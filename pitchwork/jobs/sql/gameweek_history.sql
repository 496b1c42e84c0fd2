-- Uses: history_entries
SELECT * EXCLUDE (fetch_id, fetched_at, is_newest) FROM history_entries WHERE is_newest
