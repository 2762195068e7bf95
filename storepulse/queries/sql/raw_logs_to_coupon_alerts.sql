-- uses: raw_events, minute_alerts
SELECT doc_id, mid, uids, item_ids, event_count, ts FROM minute_alerts
