-- The latest count of each product in each warehouse.
SELECT
    warehouse, product_code, record_no, snapshot_date, category, supplier, stock_units,
    reorder_point, unit_cost_usd, total_inventory_value, needs_reorder
FROM {{ clean_inventory }}
WHERE product_code IS NOT NULL
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY warehouse, product_code)
