-- The hours of a day.
SELECT printf('%02d', range) AS hour FROM range(24)
