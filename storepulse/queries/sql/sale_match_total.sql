-- uses: search_matches
SELECT search_id, (SELECT count(*) FROM search_matches m WHERE m.search_id = s.search_id) AS total
FROM search_requests s
