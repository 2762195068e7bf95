-- uses: row_images
SELECT db_name, table_name, cell.key AS col_name, count(*) AS images,
    count(*) FILTER (cell.value IS NULL) AS null_values, count(*) FILTER (cell.value = '') AS empty_values,
    any_value(all_images) - count(*) AS missing, min(entry_id) AS first_entry_id, max(entry_id) AS last_entry_id
FROM (
    SELECT *, unnest(map_entries(image)) AS cell
    FROM (SELECT *, count(*) OVER (PARTITION BY db_name, table_name) AS all_images FROM row_images)
)
GROUP BY ALL
