-- uses: sales_grid
SELECT search_id, row_number() OVER (PARTITION BY search_id ORDER BY user_id, sku_id) AS row_no,
    count(*) OVER (PARTITION BY search_id) AS total, sales_grid.*
FROM search_requests
JOIN sales_grid ON dt = search_date
WHERE start_page >= 1 AND page_size >= 1 AND len([
    term FOR term IN regexp_split_to_array(lower(coalesce(keyword, '')), '[ \t\n\v\f\r]+')
    IF NOT contains(lower(coalesce(sku_name, '')), term)
]) = 0
QUALIFY row_no > (start_page::BIGINT - 1) * page_size AND row_no <= start_page::BIGINT * page_size
