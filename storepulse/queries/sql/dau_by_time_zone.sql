-- uses: launches
WITH local_times AS (
    SELECT time_zone, mid, ts, timezone(time_zone, timezone('UTC', epoch_ms(ts))) AS clock
    FROM launches, (VALUES ('UTC'), ('Asia/Shanghai'), ('Asia/Kolkata'), ('America/New_York')) zones(time_zone)
), firsts AS (
    SELECT time_zone, mid, strftime(clock, '%Y-%m-%d') AS log_date, strftime(arg_min(clock, ts), '%H') AS log_hour
    FROM local_times
    GROUP BY ALL
)
SELECT time_zone, log_date, log_hour, count(*) AS devices FROM firsts GROUP BY ALL
