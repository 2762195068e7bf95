-- Stored order lines, each once.
-- defines: line_rows
SELECT DISTINCT * FROM order_detail
