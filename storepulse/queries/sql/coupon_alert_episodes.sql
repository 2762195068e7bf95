-- uses: stored_events, alerting_windows
SELECT mid, min(window_end) AS first_end, max(window_end) AS last_end, count(*) AS window_count,
    list_sort(list_distinct(flatten(list(uids)))) AS uids, max(len(uids)) AS peak_accounts
FROM (SELECT *, window_end - 6000 * row_number() OVER (PARTITION BY mid ORDER BY window_end) AS run
    FROM alerting_windows)
GROUP BY mid, run
