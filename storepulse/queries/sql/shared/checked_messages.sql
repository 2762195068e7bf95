-- Topic messages with their JSON object, their integer ts, and the first check that they fail.
SELECT *,
    CASE WHEN json_type(doc, '$.ts') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(doc ->> 'ts' AS BIGINT) END AS ts,
    CASE
        WHEN topic NOT IN ('topic_startup', 'topic_event', 'topic_order_info', 'topic_order_detail')
            THEN 'unknown_topic'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_object'
        WHEN topic IN ('topic_startup', 'topic_event') THEN
            CASE WHEN (doc ->> 'mid') IS NULL THEN 'missing_key' WHEN ts IS NULL THEN 'bad_time' END
        WHEN (doc ->> 'id') IS NULL THEN 'missing_key'
        WHEN topic = 'topic_order_detail' THEN CASE WHEN (doc ->> 'order_id') IS NULL THEN 'missing_key' END
        WHEN (strftime(try_strptime(doc ->> 'create_time', '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S')
            = (doc ->> 'create_time')) IS NOT TRUE THEN 'bad_time'
    END AS reason
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END::JSON AS doc FROM topic_messages)
