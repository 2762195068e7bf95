-- uses: search_matches
SELECT search_id, IF(user_gender IN ('M', 'F'), user_gender, 'unknown') AS gender, count(*) AS sale_count,
    ((20000 * count(*) + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS share_percent
FROM (SELECT *, count(*) OVER (PARTITION BY search_id) AS total FROM search_matches)
GROUP BY search_id, gender, total
