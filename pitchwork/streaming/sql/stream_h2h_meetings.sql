-- Uses: h2h_master, meeting_reports
SELECT m.*, count(*) AS reports, min(landed_at) AS first_landed_at,
       max(landed_at) AS last_landed_at
FROM h2h_master AS m
JOIN meeting_reports AS r
  ON [team_a, team_b] = list_sort([m.team, m.opponent]) AND r.match_date = m.match_date
GROUP BY ALL
