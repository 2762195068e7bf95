-- uses: readable_requests, day_hours
WITH firsts AS (
    SELECT log_date::DATE AS day, mid, strftime(epoch_ms(min(ts)), '%H') AS hour
    FROM readable_requests
    WHERE mid IS NOT NULL AND text_topic = 'topic_startup'
    GROUP BY ALL
)
SELECT d.day::VARCHAR AS report_date, h.hour AS log_hour,
    (SELECT count(*) FROM firsts f WHERE f.day = d.day AND f.hour = h.hour) AS today,
    (SELECT count(*) FROM firsts f WHERE f.day = d.day - 1 AND f.hour = h.hour) AS yesterday
FROM (SELECT DISTINCT day FROM firsts) d, day_hours h
