-- The raw shipments of all landed snapshots.
SELECT
    * EXCLUDE (item),
    item ->> 'shipment_id' AS shipment_id,
    item ->> 'product_code' AS product_code,
    item ->> 'product_name' AS product_name,
    item ->> 'brand' AS brand,
    item ->> 'quantity_units' AS quantity_units,
    item ->> 'origin_warehouse' AS origin_warehouse,
    item ->> 'dest_warehouse' AS dest_warehouse,
    item ->> 'supplier' AS supplier,
    item ->> 'status' AS status,
    item ->> 'ship_date' AS ship_date,
    item ->> 'expected_delivery' AS expected_delivery,
    item ->> 'unit_weight_kg' AS unit_weight_kg,
    item ->> 'freight_cost_usd' AS freight_cost_usd,
    item ->> 'category' AS category,
    item ->> 'packaging' AS packaging,
    item ->> 'extracted_at' AS extracted_at
FROM {{ landed_records }}
WHERE starts_with(snapshot_name, 'shipments_raw_')
