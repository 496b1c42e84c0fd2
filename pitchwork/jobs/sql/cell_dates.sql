-- Every text in the raw tables that reads as a date, with that date.
WITH texts AS (
    SELECT match_date AS cell FROM fixture_rows UNION SELECT match_date FROM match_logs
), cleaned AS (
    SELECT cell, regexp_replace(cell, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS plain FROM texts
)
SELECT cell, try_strptime(plain, ['%Y-%m-%d', '%d/%m/%Y'])::DATE AS day
FROM cleaned
WHERE regexp_full_match(plain, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}') AND day >= DATE '0001-01-01'
