-- Uses: typed_fixture_rows
SELECT * EXCLUDE (scraped_at)
FROM typed_fixture_rows AS typed
WHERE scraped_at = (
    SELECT max(scraped_at) FROM fixture_rows
    WHERE league_id = typed.league_id AND season = typed.season
)
