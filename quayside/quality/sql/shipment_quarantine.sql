-- The raw shipment records that have a fault.
SELECT
    record_no, r.run_id, r.shipment_id, r.supplier,
    concat_ws(
        ',',
        CASE WHEN s.origin_warehouse = s.dest_warehouse THEN 'self_shipment' END,
        CASE WHEN s.shipment_id IS NULL THEN 'missing_id' END,
        CASE WHEN s.freight_cost_usd IS NULL OR s.freight_cost_usd <= 0 THEN 'no_freight' END,
        CASE WHEN s.status = 'Unknown' THEN 'bad_status' END,
        CASE WHEN s.transit_days IS NULL THEN 'bad_date' END,
        CASE WHEN s.transit_days < 0 THEN 'negative_transit' END
    ) AS reasons,
    CASE
        WHEN contains(reasons, 'self_shipment') THEN 'bronze'
        WHEN contains(reasons, 'missing_id') OR contains(reasons, 'no_freight') THEN 'silver'
        ELSE 'staging'
    END AS last_layer
FROM shipments_raw AS r JOIN {{ standard_shipments_of(shipments_raw) }} AS s USING (record_no)
WHERE reasons <> ''
