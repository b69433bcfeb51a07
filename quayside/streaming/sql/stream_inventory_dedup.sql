-- The stream must give the rows of the batch job.
SELECT
    record_no, warehouse, product_code, snapshot_date, category, supplier, stock_units,
    reorder_point, unit_cost_usd, total_inventory_value, needs_reorder
FROM {{ clean_inventory }}
