-- The control totals of two databases: one from the latest snapshots, one from all raw records.
SELECT 'LATEST' AS database_name, * FROM {{ full_refresh }}
UNION ALL
SELECT 'HISTORY', * FROM (
    WITH raw_products AS (FROM products_raw),
    raw_shipments AS (FROM shipments_raw),
    raw_inventory AS (FROM inventory_raw)
    FROM {{ published_totals }}
)
