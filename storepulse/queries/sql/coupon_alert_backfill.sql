-- uses: stored_events, minute_alerts
SELECT doc_id, mid, uids, item_ids, events, ts, log_date FROM minute_alerts
