-- uses: search_matches
SELECT search_id,
    CASE WHEN user_age < 20 THEN 'under_20' WHEN user_age <= 30 THEN '20_to_30' WHEN user_age > 30 THEN 'over_30'
        ELSE 'unknown' END AS age_band,
    count(*) AS sale_count, ((20000 * count(*) + total) // (2 * total) * 0.01)::DECIMAL(5, 2) AS share_percent
FROM (SELECT *, count(*) OVER (PARTITION BY search_id) AS total FROM search_matches)
GROUP BY search_id, age_band, total
