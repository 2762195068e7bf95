-- Each device and account that took coupons together.
SELECT mid, uid, count(DISTINCT log_id) AS coupons
FROM event_logs
WHERE event_id = 'coupon' AND mid IS NOT NULL AND uid IS NOT NULL
GROUP BY ALL
