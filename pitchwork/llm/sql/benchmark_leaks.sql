WITH worded AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL SELECT true, item_id, text FROM benchmark
    )
), shingles AS (
    SELECT DISTINCT is_item, id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)), lambda i: array_to_string(words[i + 1:i + 5], ' ')
    )) AS shingle
    FROM worded WHERE len(words) > 0
), items AS (
    SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS size
    FROM shingles WHERE is_item
), leaks AS (
    SELECT id AS doc_id, item_id, count(*) / any_value(size) AS share
    FROM shingles JOIN items USING (shingle) WHERE NOT is_item
    GROUP BY ALL HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
    coalesce(max(share), 0) AS containment, first(item_id ORDER BY share DESC, item_id) AS item_id
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
