-- uses: stored_events, minute_alerts
SELECT mid, window_end FROM minute_alerts
