-- uses: shop_changes
WITH writes AS (
    SELECT id, entry_id, row_no, event_type, epoch_us(change_ts) AS changed, image['order_status'] AS status,
        image['user_id'] AS user_id, image['expire_time'] AS expire_time
    FROM shop_changes
    WHERE table_name = 'order_info' AND event_type <> 'DELETE'
), placed AS (
    SELECT *, try_strptime(expire_time, '%Y-%m-%d %H:%M:%S') AS deadline
    FROM writes
    WHERE event_type = 'INSERT'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY entry_id, row_no) = 1
)
SELECT id AS order_id, user_id, expire_time,
    EXISTS (FROM writes w WHERE w.id = o.id AND w.status = 'paid' AND w.changed > epoch_us(deadline)) AS paid_late
FROM placed o
WHERE status = 'unpaid' AND strftime(deadline, '%Y-%m-%d %H:%M:%S') = expire_time
    AND epoch_us(deadline) < (SELECT epoch_us(max(change_ts)) FROM change_feed)
    AND NOT EXISTS (FROM writes w
        WHERE w.id = o.id AND w.status IN ('paid', 'cancelled') AND w.changed <= epoch_us(deadline))
