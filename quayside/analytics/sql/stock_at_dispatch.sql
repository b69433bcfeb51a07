-- Each shipment with the last count at its origin.
SELECT
    s.record_no, s.origin_warehouse, s.product_code, s.ship_date, s.quantity_units,
    c.snapshot_date, c.stock_units, c.unit_cost_usd,
    s.quantity_units * {{ cents(c.unit_cost_usd) }} / 100 AS goods_value_usd,
    s.quantity_units > c.stock_units AS exceeds_stock
FROM {{ clean_shipments }} AS s
LEFT JOIN (FROM {{ clean_inventory }} WHERE warehouse <> 'Unknown') AS c
    ON c.warehouse = s.origin_warehouse AND c.product_code = s.product_code
    AND c.snapshot_date <= s.ship_date
QUALIFY row_number() OVER (PARTITION BY s.record_no ORDER BY c.snapshot_date DESC) = 1
