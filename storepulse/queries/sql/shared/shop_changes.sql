-- The shop's inserted, updated and deleted rows that have an id.
-- uses: row_images
SELECT *, image['id'] AS id
FROM row_images
WHERE db_name = 'shop' AND event_type IN ('INSERT', 'UPDATE', 'DELETE') AND image['id'] IS NOT NULL
