-- Lines with their well-formed price and quantity, each null otherwise.
SELECT *,
    CASE WHEN regexp_full_match(order_price, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
        THEN order_price END::DECIMAL(18, 2) AS price,
    CASE WHEN regexp_full_match(sku_num, '[0-9]{1,9}') THEN sku_num END::BIGINT AS units,
    price::DECIMAL(38, 2) * units AS amount
FROM line_rows
