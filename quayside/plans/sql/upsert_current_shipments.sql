-- Each shipment's most recently extracted record.
SELECT
    shipment_id, product_code, ship_date, record_no, supplier, origin_warehouse, dest_warehouse,
    status, expected_delivery, transit_days, quantity_units, unit_weight_kg, freight_cost_usd,
    category, extracted_at
FROM {{ clean_shipments }}
WHERE shipment_id IS NOT NULL AND product_code IS NOT NULL AND ship_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY shipment_id, product_code, ship_date
    ORDER BY {{ iso_timestamp(extracted_at) }} DESC NULLS LAST, record_no DESC
)
