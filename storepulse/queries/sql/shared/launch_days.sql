-- Every date from the first launch to the last.
-- uses: launches
SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM launches
