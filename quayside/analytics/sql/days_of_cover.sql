-- Each position's stock against its dispatches in the 28 days before the count.
SELECT
    warehouse, c.product_code, snapshot_date, stock_units, total_inventory_value,
    max(ship_date) AS last_dispatch,
    coalesce(sum(quantity_units) FILTER (ship_date >= snapshot_date - INTERVAL 28 DAYS), 0)::BIGINT
        AS units_28d,
    28 * greatest(stock_units, 0) / nullif(units_28d, 0) AS days_of_cover,
    stock_units > 0 AND units_28d = 0 AS is_idle
FROM {{ upsert_current_stock }} AS c
LEFT JOIN (FROM {{ upsert_current_shipments }} WHERE quantity_units > 0) AS s
    ON origin_warehouse = warehouse AND s.product_code = c.product_code
    AND ship_date < snapshot_date
GROUP BY warehouse, c.product_code, snapshot_date, stock_units, total_inventory_value
