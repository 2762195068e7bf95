-- uses: readable_requests
SELECT log_date, text_topic, typed_topic, count(*) AS requests, count(DISTINCT mid) AS devices,
    count(DISTINCT mid) FILTER (typed_topic = 'topic_startup' AND NOT counted) AS lost_devices
FROM (
    SELECT *, IF((doc ->> 'logType') IN ('event', 'startup'), 'topic_' || (doc ->> 'logType'),
        'unknown') AS typed_topic,
        bool_or(text_topic = 'topic_startup') OVER (PARTITION BY log_date, mid) AS counted
    FROM readable_requests
)
GROUP BY ALL
