-- uses: search_matches
SELECT search_id, total,
    IF(start_page >= 1 AND page_size >= 1, greatest(0, least(page_size, total - (start_page::BIGINT - 1) * page_size)),
        0) AS page_rows
FROM (SELECT *, (SELECT count(*) FROM search_matches m WHERE m.search_id = s.search_id) AS total FROM search_requests s)
