-- The raw stock counts of all landed snapshots.
SELECT
    * EXCLUDE (item),
    item ->> 'snapshot_date' AS snapshot_date,
    item ->> 'warehouse' AS warehouse,
    item ->> 'product_code' AS product_code,
    item ->> 'product_name' AS product_name,
    item ->> 'brand' AS brand,
    item ->> 'category' AS category,
    item ->> 'stock_units' AS stock_units,
    item ->> 'reorder_point' AS reorder_point,
    item ->> 'unit_cost_usd' AS unit_cost_usd,
    item ->> 'supplier' AS supplier,
    item ->> 'extracted_at' AS extracted_at
FROM {{ landed_records }}
WHERE starts_with(snapshot_name, 'inventory_raw_')
