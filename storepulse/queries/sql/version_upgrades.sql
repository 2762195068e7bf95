-- uses: launches
SELECT log_date, from_version, to_version,
    CASE
        WHEN NOT regexp_full_match(from_version || ' ' || to_version, '(\d{1,9}\.){2}\d{1,9} (\d{1,9}\.){2}\d{1,9}')
            THEN 'other'
        WHEN TRY_CAST(split(to_version, '.') AS INT[]) > TRY_CAST(split(from_version, '.') AS INT[]) THEN 'upgrade'
        WHEN TRY_CAST(split(to_version, '.') AS INT[]) < TRY_CAST(split(from_version, '.') AS INT[]) THEN 'downgrade'
        ELSE 'other'
    END AS direction,
    count(*) AS changes, count(DISTINCT mid) AS devices
FROM (
    SELECT log_date, mid, app_version AS to_version,
        lag(app_version) OVER (PARTITION BY mid ORDER BY ts, log_id) AS from_version
    FROM launches
    WHERE app_version IS NOT NULL
)
WHERE from_version <> to_version
GROUP BY ALL
