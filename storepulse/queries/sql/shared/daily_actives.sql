-- Each device's first launch of each date, and whether that is its first date.
-- uses: launches
SELECT *, day = min(day) OVER (PARTITION BY mid) AS is_new
FROM launches
QUALIFY row_number() OVER (PARTITION BY mid, day ORDER BY ts, log_id) = 1
