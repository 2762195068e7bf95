-- uses: launches
SELECT day::DATE::VARCHAR AS report_date, (day::DATE - 1)::VARCHAR AS previous_date
FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM launches)
