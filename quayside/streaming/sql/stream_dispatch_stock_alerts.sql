-- The shipments that leave within seven days after a low count at their origin.
SELECT
    s.record_no AS shipment_record_no,
    c.record_no AS count_record_no,
    warehouse, product_code, snapshot_date, stock_units, ship_date, quantity_units
FROM {{ clean_shipments }} AS s JOIN {{ clean_inventory }} AS c USING (product_code)
WHERE needs_reorder AND warehouse = origin_warehouse AND warehouse <> 'Unknown'
    AND snapshot_date <= ship_date AND ship_date < snapshot_date + INTERVAL 7 DAYS
