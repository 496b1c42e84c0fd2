-- One row per figure cell of the scraped stat rows.
-- Uses: cell_numbers
SELECT cells.*, number
FROM (
    FROM season_stats UNPIVOT INCLUDE NULLS (cell FOR figure IN (
        starts, minutes, nineties, gls, ast, crdy, crdr, xg, npxg, xag,
        sh, cmp, att, sca, gca, tkl, touches))
) AS cells
LEFT JOIN cell_numbers USING (cell)
