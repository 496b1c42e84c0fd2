-- Uses: player_directory, player_season_master
WITH folded AS (
    SELECT name, nullif(trim(regexp_replace(
               lower(strip_accents(split_part(name, '\', 1))), '[\s\pZ]+', ' ', 'g')), '') AS plain
    FROM (SELECT full_name AS name FROM player_directory
          UNION SELECT player FROM player_season_master)
), latest AS (
    SELECT stat_id, squad, minutes, plain
    FROM player_season_master JOIN folded ON name = player
    WHERE season = (SELECT max(season) FROM player_season_master)
)
SELECT player_id, full_name, team_name, count(latest.stat_id) AS candidates,
       first(latest.stat_id ORDER BY minutes DESC NULLS LAST, latest.stat_id) AS stat_id
FROM player_directory
JOIN folded ON name = full_name
LEFT JOIN latest ON latest.plain = folded.plain AND squad = team_name
GROUP BY player_id, full_name, team_name
