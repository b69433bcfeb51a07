-- Counts that name a product.
SELECT
    warehouse, product_code, product_name, brand, category, supplier, stock_units, reorder_point,
    unit_cost_usd, total_inventory_value, needs_reorder,
    CAST(snapshot_date AS DATE) AS snapshot_date
FROM {{ clean_inventory }}
WHERE product_code IS NOT NULL
