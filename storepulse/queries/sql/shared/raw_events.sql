-- Raw logs as the input of the coupon rule.
-- defines: rule_events
-- uses: readable_requests
SELECT mid, ts, doc ->> 'uid' AS uid, doc ->> 'eventId' AS event_id, doc ->> 'itemId' AS item_id
FROM readable_requests
WHERE mid IS NOT NULL AND text_topic = 'topic_event'
