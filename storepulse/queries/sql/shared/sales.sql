-- The sales in stored history.
-- uses: stored_orders, stored_lines, bought_lines
SELECT * FROM bought_lines WHERE in_time
