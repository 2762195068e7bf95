-- The event topic as the input of the coupon rule.
-- defines: rule_events
-- uses: log_messages
SELECT * FROM log_messages WHERE topic = 'topic_event'
