-- Each alert with the open shipments that are due since its count.
SELECT
    warehouse, a.product_code, snapshot_date, stock_units, reorder_point,
    count(s.record_no) AS inbound_shipments,
    coalesce(sum(quantity_units), 0)::BIGINT AS inbound_units,
    min(expected_delivery) AS next_delivery,
    stock_units + inbound_units > reorder_point AS covered
FROM {{ reorder_alerts }} AS a
LEFT JOIN (
    FROM {{ upsert_current_shipments }}
    WHERE quantity_units > 0 AND status NOT IN ('Delivered', 'Unknown')
) AS s
    ON dest_warehouse = warehouse AND s.product_code = a.product_code
    AND expected_delivery >= snapshot_date
GROUP BY warehouse, a.product_code, snapshot_date, stock_units, reorder_point
