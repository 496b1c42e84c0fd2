-- Uses: typed_fixture_rows
SELECT league_id, season, home, away, row_id, scraped_at, wk, match_date,
       home_goals, away_goals, home_xg, away_xg, count(DISTINCT scraped_at) OVER w AS scrape_count
FROM typed_fixture_rows
WHERE home IS NOT NULL AND away IS NOT NULL
WINDOW w AS (PARTITION BY league_id, season, home, away)
QUALIFY row_number() OVER (w ORDER BY scraped_at DESC, row_id DESC) = 1
