-- The change feed's row images, each once, as maps.
SELECT * EXCLUDE (cells, named), map_from_entries(
    list_filter(named, lambda cell, i: NOT list_contains([later.col_name FOR later IN named[i + 1:]], cell.col_name))
) AS image
FROM (
    SELECT *, [cell FOR cell IN cells IF cell.col_name IS NOT NULL] AS named
    FROM (
        SELECT * EXCLUDE (row_data), generate_subscripts(row_data, 1)::INT AS row_no, unnest(row_data) AS cells
        FROM (SELECT DISTINCT * FROM change_feed WHERE entry_type = 'ROWDATA')
    )
    WHERE cells IS NOT NULL
)
