-- uses: actions
SELECT window_end, row_number() OVER (PARTITION BY window_end ORDER BY devices DESC, click_count DESC,
    item_id)::INT AS item_rank,
    item_id, devices, click_count
FROM (
    SELECT (ts // 600000 + step) * 600000 AS window_end, item_id, count(DISTINCT mid) AS devices,
        count(*) AS click_count
    FROM actions, range(1, 7) AS steps(step)
    WHERE event_id = 'clickItem' AND mid IS NOT NULL AND item_id IS NOT NULL
    GROUP BY ALL
)
QUALIFY item_rank <= 10
