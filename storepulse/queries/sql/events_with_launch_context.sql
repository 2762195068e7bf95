-- uses: actions, launches
SELECT e.log_id, e.mid, e.ts, l.log_id AS launch_log_id, channel, app_version, e.ts - l.ts AS ms_since_launch
FROM actions e
ASOF LEFT JOIN (SELECT * FROM launches QUALIFY row_number() OVER (PARTITION BY mid, ts ORDER BY log_id DESC) = 1) l
    ON l.mid = e.mid AND e.ts >= l.ts
