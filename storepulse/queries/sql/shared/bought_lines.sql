-- Order lines of known users, with the buyer.
-- uses: order_lines
SELECT l.*, price::VARCHAR::DOUBLE AS sku_price, gender AS user_gender, user_level,
    CASE WHEN strftime(try_strptime(birthday, '%Y-%m-%d'), '%Y-%m-%d') = birthday
        THEN trunc((DATE '2024-04-01' - try_strptime(birthday, '%Y-%m-%d')::DATE) / 365) END::INT AS user_age
FROM order_lines l
JOIN user_info u ON u.id = l.user_id
