-- uses: sales
SELECT p.province_id, province_name, count(order_detail_id) AS sale_count, coalesce(sum(s.units), 0)::BIGINT AS units,
    coalesce(sum(s.units), 0)::BIGINT // 100 AS band
FROM provinces p
FULL JOIN sales s ON s.province_id = p.province_id
GROUP BY p.province_id, province_name
