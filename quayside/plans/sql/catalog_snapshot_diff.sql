-- The differences between the last two product snapshots.
WITH names AS (
    SELECT list(DISTINCT snapshot_name ORDER BY snapshot_name DESC) AS newest_first
    FROM bronze_files WHERE starts_with(snapshot_name, 'products_raw_')
),
landed AS (FROM {{ landed_products }} WHERE code IS NOT NULL),
newer AS (FROM landed WHERE snapshot_name = (SELECT newest_first[1] FROM names)),
older AS (FROM landed WHERE snapshot_name = (SELECT newest_first[2] FROM names))
SELECT
    product_code,
    CASE
        WHEN o.record_no IS NULL THEN 'added' WHEN n.record_no IS NULL THEN 'removed' ELSE 'changed'
    END AS change_type,
    concat_ws(
        ',',
        CASE WHEN o.product_name <> n.product_name THEN 'product_name' END,
        CASE WHEN o.brand <> n.brand THEN 'brand' END,
        CASE WHEN o.quantity <> n.quantity THEN 'quantity' END,
        CASE WHEN o.packaging <> n.packaging THEN 'packaging' END,
        CASE WHEN o.categories_tags <> n.categories_tags THEN 'categories_tags' END,
        CASE WHEN o.countries_tags <> n.countries_tags THEN 'countries_tags' END,
        CASE WHEN o.labels_tags <> n.labels_tags THEN 'labels_tags' END
    ) AS changed_fields,
    o.product_name AS old_name,
    n.product_name AS new_name
FROM {{ silver_products_of(older) }} AS o
FULL JOIN {{ silver_products_of(newer) }} AS n USING (product_code)
WHERE change_type <> 'changed' OR changed_fields <> ''
