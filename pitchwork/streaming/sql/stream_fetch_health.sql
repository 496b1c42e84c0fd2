-- Uses: fetch_outcomes
SELECT source, to_timestamp(floor(epoch(fetched_at) / 3600) * 3600) AS hour_start,
       count(*) AS fetches, count(*) FILTER (outcome = 'valid') AS valid,
       count(*) FILTER (outcome = 'malformed') AS malformed,
       count(*) FILTER (outcome = 'throttled') AS throttled,
       count(*) FILTER (outcome = 'failed') AS failed
FROM fetch_outcomes
GROUP BY source, hour_start
