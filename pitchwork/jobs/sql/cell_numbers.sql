-- Every text in the raw tables that reads as a number, with that number.
WITH texts AS (
    SELECT unnest([rk, starts, minutes, nineties, gls, ast, crdy, crdr, xg, npxg, xag,
                   sh, cmp, att, sca, gca, tkl, touches]) AS cell
    FROM season_stats
    UNION SELECT unnest([wk, home_xg, away_xg]) FROM fixture_rows
    UNION SELECT unnest(regexp_split_to_array(score, '[-–]')) FROM fixture_rows
    UNION SELECT unnest([goals_for, goals_against]) FROM match_logs
), cleaned AS (
    SELECT cell, replace(regexp_replace(cell, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), ',', '') AS plain
    FROM texts
)
SELECT cell, TRY_CAST(plain AS DOUBLE) AS number
FROM cleaned
WHERE regexp_full_match(plain, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
  AND isfinite(TRY_CAST(plain AS DOUBLE))
