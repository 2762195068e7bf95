-- uses: daily_actives
SELECT log_date,
    coalesce(nullif(concat_ws(',',
        IF(grouping(area) = 0, 'area', NULL), IF(grouping(os) = 0, 'os', NULL),
        IF(grouping(channel) = 0, 'channel', NULL), IF(grouping(app_version) = 0, 'app_version', NULL)
    ), ''), 'all') AS grouped_by,
    area, os, channel, app_version, count(*) AS devices, count(*) FILTER (is_new) AS new_devices
FROM daily_actives
GROUP BY log_date, CUBE (area, os, channel, app_version)
