-- uses: coupon_links
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY mid) AS size FROM coupon_links QUALIFY size >= 3)
SELECT a.mid AS mid_a, b.mid AS mid_b, count(*) AS shared_accounts,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM sized a
JOIN sized b ON a.uid = b.uid AND a.mid < b.mid
GROUP BY a.mid, b.mid, a.size, b.size
HAVING similarity >= 0.5
