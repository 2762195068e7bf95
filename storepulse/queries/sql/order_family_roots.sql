-- uses: stored_orders
WITH RECURSIVE family AS (
    SELECT id, id AS root_id, 0 AS depth, IF(coalesce(parent_order_id, '') = '', 'complete', 'orphaned') AS status
    FROM order_rows
    WHERE coalesce(parent_order_id, '') = '' OR parent_order_id NOT IN (SELECT id FROM order_rows)
    UNION ALL
    SELECT child.id, root_id, depth + 1, status
    FROM family
    JOIN order_rows child ON nullif(child.parent_order_id, '') = family.id
)
SELECT id AS order_id, root_id, depth, coalesce(status, 'loop') AS status, family_size
FROM order_rows
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM family) USING (id)
