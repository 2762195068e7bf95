-- uses: stored_orders, typed_orders
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY amount) - 1) // count(*) OVER ())::INT AS spend_score
FROM (
    SELECT user_id, (max(max(epoch_ms(created)::DATE)) OVER () - max(epoch_ms(created)::DATE))::INT AS recency_days,
        count(*) AS order_count, coalesce(sum(total), 0) AS amount
    FROM typed_orders
    WHERE created IS NOT NULL AND user_id IS NOT NULL
    GROUP BY user_id
)
