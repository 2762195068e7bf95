-- Stored orders, each once.
-- defines: order_rows
SELECT DISTINCT * FROM order_info
