-- uses: readable_requests
WITH fields AS (
    SELECT log_date, request_id, field.key AS field_name, CASE field.type
        WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'number' WHEN 'UBIGINT' THEN 'number' WHEN 'DOUBLE'
            THEN 'number'
        ELSE lower(field.type)
    END AS json_kind
    FROM readable_requests, json_each(doc) AS field
)
SELECT log_date, field_name, json_kind, count(*) AS requests, min(request_id) AS first_request_id,
    count(*) / any_value(all_requests) AS share,
    field_name IN ('mid', 'uid', 'appId', 'area', 'os', 'channel', 'logType', 'version', 'eventId', 'pageId',
        'nextPageId', 'itemId', 'ts') AS known
FROM fields
JOIN (SELECT log_date, count(*) AS all_requests FROM readable_requests GROUP BY ALL) USING (log_date)
GROUP BY log_date, field_name, json_kind
