-- uses: daily_actives
SELECT log_date, mid, uid, app_id, area, os, channel, log_type, app_version, ts, log_hour FROM daily_actives
