SELECT s.page_id AS search_page_id, m.page_id AS match_page_id, search_text,
       s.fetched_at AS searched_at,
       (epoch_us(m.fetched_at) - epoch_us(s.fetched_at)) // 1000000 AS wait_seconds
FROM search_pages AS s
LEFT JOIN (SELECT * FROM match_pages WHERE html IS NOT NULL) AS m
  ON home || ' vs ' || away || ' ' || match_date = search_text
 AND epoch_us(m.fetched_at) BETWEEN epoch_us(s.fetched_at) AND epoch_us(s.fetched_at) + 600000000
WHERE site = 'scores' AND search_text LIKE '% vs %'
