-- uses: stored_orders, stored_lines, bought_lines
SELECT dt, count(*) FILTER (in_time) AS sales_before, count(*) FILTER (NOT in_time) AS repaired,
    count(*) AS sales_after,
    coalesce(sum(amount) FILTER (NOT in_time), 0) AS repaired_amount
FROM bought_lines
GROUP BY dt
