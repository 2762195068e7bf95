-- uses: holdings
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY sku_id) AS held FROM holdings)
SELECT a.sku_id, b.sku_id AS partner_sku_id,
    row_number() OVER (PARTITION BY a.sku_id ORDER BY count(*) DESC, b.sku_id)::INT AS partner_rank,
    count(*) AS baskets, count(*) / a.held AS confidence,
    count(*) / a.held / (b.held / (SELECT count(DISTINCT order_id) FROM holdings)) AS lift
FROM counted a
JOIN counted b ON a.order_id = b.order_id AND a.sku_id <> b.sku_id
GROUP BY a.sku_id, b.sku_id, a.held, b.held
HAVING count(*) >= 2
QUALIFY partner_rank <= 10
