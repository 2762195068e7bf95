-- uses: stored_events, alerting_windows
SELECT mid, window_end, uids, item_ids, events, event_count FROM alerting_windows
