-- uses: stored_orders
SELECT min(id) AS first_order_id, phone[:3] || '****' || phone[8:] AS masked_tel,
    list_sort(list(DISTINCT user_id)) AS user_ids, count(*) AS order_count
FROM (SELECT *, right(regexp_replace(consignee_tel, '[^0-9]', '', 'g'), 11) AS phone FROM order_rows)
WHERE user_id IS NOT NULL AND length(phone) = 11
GROUP BY phone
HAVING count(DISTINCT user_id) >= 3
