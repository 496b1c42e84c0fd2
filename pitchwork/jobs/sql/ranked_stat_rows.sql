-- The scraped stat rows that have a running number.
-- Uses: cell_numbers
SELECT * FROM season_stats WHERE rk IN (SELECT cell FROM cell_numbers)
