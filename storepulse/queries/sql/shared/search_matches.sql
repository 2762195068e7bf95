-- Each saved search with the sales that it matches.
-- uses: sales
SELECT *
FROM search_requests
JOIN sales ON dt = search_date
WHERE len([
    term FOR term IN regexp_split_to_array(lower(coalesce(keyword, '')), '[ \t\n\v\f\r]+')
    IF NOT contains(lower(coalesce(sku_name, '')), term)
]) = 0
