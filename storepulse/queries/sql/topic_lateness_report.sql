-- uses: checked_messages
SELECT topic, strftime(make_timestamp(epoch_us(broker_ts)), '%Y-%m-%d') AS arrival_date, count(*) AS messages,
    count(*) FILTER (behind > 0) AS out_of_order, count(*) FILTER (behind > 10000) AS over_10s,
    count(*) FILTER (behind > 1800000) AS over_30m, count(*) FILTER (behind > 7200000) AS over_2h,
    max(behind) AS max_behind_ms
FROM (
    SELECT *, max(ts) OVER (PARTITION BY topic ORDER BY message_id) - ts AS behind
    FROM checked_messages
    WHERE topic IN ('topic_startup', 'topic_event') AND ts IS NOT NULL
)
GROUP BY ALL
