-- Shipments with an id and a charge, without the load time.
SELECT
    shipment_id, product_code, product_name, brand, supplier, status, origin_warehouse,
    dest_warehouse, quantity_units, freight_cost_usd, unit_weight_kg, transit_days,
    CAST(ship_date AS DATE) AS ship_date,
    CAST(expected_delivery AS DATE) AS expected_delivery_date,
    category
FROM {{ clean_shipments }}
WHERE shipment_id IS NOT NULL AND freight_cost_usd > 0
