-- Orders with their well-formed total and valid creation time, each null otherwise.
SELECT *,
    CASE WHEN regexp_full_match(total_amount, '-?[0-9]{1,12}(\.[0-9]{1,2})?')
        THEN total_amount END::DECIMAL(18, 2) AS total,
    CASE WHEN strftime(try_strptime(create_time, '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = create_time
        THEN epoch_ms(try_strptime(create_time, '%Y-%m-%d %H:%M:%S')) END AS created
FROM order_rows
