-- The positions whose latest count is low.
SELECT
    warehouse, product_code, product_name, supplier, snapshot_date, stock_units, reorder_point,
    reorder_point - stock_units AS shortfall_units,
    stock_units <= 0 AS out_of_stock
FROM {{ clean_inventory }}
WHERE product_code IS NOT NULL
QUALIFY snapshot_date = max(snapshot_date) OVER (PARTITION BY warehouse, product_code)
    AND needs_reorder
