-- uses: actions
SELECT page_id, next_page_id, count(*) AS moves, count(DISTINCT mid) AS devices,
    count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS share,
    row_number() OVER (PARTITION BY page_id ORDER BY count(*) DESC, next_page_id NULLS LAST)::INT AS next_rank
FROM actions
WHERE page_id IS NOT NULL
GROUP BY page_id, next_page_id
