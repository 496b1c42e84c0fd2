-- The fixtures of all scrapes, typed.
-- Uses: cell_numbers, cell_dates
SELECT row_id, league_id, season, scraped_at, TRY_CAST(trunc(weeks.number) AS INTEGER) AS wk,
       day AS match_date, home, away, scored.number AS home_goals, conceded.number AS away_goals,
       created.number AS home_xg, allowed.number AS away_xg
FROM fixture_rows AS raw
JOIN cell_numbers AS weeks ON weeks.cell = raw.wk
LEFT JOIN cell_dates ON cell_dates.cell = raw.match_date
LEFT JOIN cell_numbers AS scored ON scored.cell = regexp_split_to_array(score, '[-–]')[1]
LEFT JOIN cell_numbers AS conceded ON conceded.cell = regexp_split_to_array(score, '[-–]')[2]
LEFT JOIN cell_numbers AS created ON created.cell = raw.home_xg
LEFT JOIN cell_numbers AS allowed ON allowed.cell = raw.away_xg
