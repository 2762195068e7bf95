-- Stored events as the input of the coupon rule.
-- defines: rule_events
SELECT DISTINCT * FROM event_logs WHERE mid IS NOT NULL
