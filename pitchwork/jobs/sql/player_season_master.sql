-- Uses: ranked_stat_rows, stat_cells
WITH firsts AS (
    SELECT min(row_id) AS row_id
    FROM ranked_stat_rows
    GROUP BY season, player, nation, pos, squad, age, kind
)
SELECT min(row_id) AS stat_id, season, player, nation, pos, squad, age,
       max(number) FILTER (kind = 'standard' AND figure = 'starts') AS starts,
       max(number) FILTER (kind = 'standard' AND figure = 'minutes') AS minutes,
       max(number) FILTER (kind = 'standard' AND figure = 'nineties') AS nineties,
       max(number) FILTER (kind = 'standard' AND figure = 'gls') AS gls,
       max(number) FILTER (kind = 'standard' AND figure = 'ast') AS ast,
       max(number) FILTER (kind = 'standard' AND figure = 'crdy') AS crdy,
       max(number) FILTER (kind = 'standard' AND figure = 'crdr') AS crdr,
       max(number) FILTER (kind = 'standard' AND figure = 'xg') AS xg,
       max(number) FILTER (kind = 'standard' AND figure = 'npxg') AS npxg,
       max(number) FILTER (kind = 'standard' AND figure = 'xag') AS xag,
       max(number) FILTER (kind = 'shooting' AND figure = 'sh') AS sh,
       max(number) FILTER (kind = 'passing' AND figure = 'cmp') AS cmp,
       max(number) FILTER (kind = 'passing' AND figure = 'att') AS att,
       max(number) FILTER (kind = 'gca' AND figure = 'sca') AS sca,
       max(number) FILTER (kind = 'gca' AND figure = 'gca') AS gca,
       max(number) FILTER (kind = 'defense' AND figure = 'tkl') AS tkl,
       max(number) FILTER (kind = 'possession' AND figure = 'touches') AS touches
FROM stat_cells JOIN firsts USING (row_id)
GROUP BY season, player, nation, pos, squad, age
