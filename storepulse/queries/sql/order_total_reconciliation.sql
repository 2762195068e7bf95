-- uses: stored_orders, stored_lines, typed_orders, typed_lines
SELECT *, total_amount - lines_amount AS difference,
    CASE WHEN line_count = 0 THEN 'no_lines' WHEN difference IS NULL THEN 'unreadable' WHEN difference = 0 THEN 'equal'
        WHEN difference < 0 THEN 'total_lower' ELSE 'total_higher' END AS verdict
FROM (
    SELECT o.id AS order_id, count(l.id) AS line_count, total AS total_amount,
        CASE WHEN bool_and(amount IS NOT NULL) THEN sum(amount) END AS lines_amount
    FROM typed_orders o
    LEFT JOIN typed_lines l ON l.order_id = o.id
    GROUP BY o.id, total
)
