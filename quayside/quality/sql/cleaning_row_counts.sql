-- What cleaning and staging keep of each run.
WITH records AS (
    SELECT 'products' AS entity, r.run_id, c.record_no AS kept, false AS staged
    FROM products_raw AS r LEFT JOIN {{ clean_products }} AS c ON r.record_no = c.record_no
    UNION ALL
    SELECT 'shipments', r.run_id, c.record_no, c.shipment_id IS NOT NULL AND c.freight_cost_usd > 0
    FROM shipments_raw AS r LEFT JOIN {{ clean_shipments }} AS c ON r.record_no = c.record_no
    UNION ALL
    SELECT 'inventory', r.run_id, c.record_no, c.product_code IS NOT NULL
    FROM inventory_raw AS r LEFT JOIN {{ clean_inventory }} AS c ON r.record_no = c.record_no
)
SELECT
    entity, run_id,
    count(*) AS rows_in,
    count(*) - count(kept) AS rows_removed,
    count(kept) AS rows_out,
    CASE WHEN entity <> 'products' THEN count(*) FILTER (staged) END AS rows_staged
FROM records
GROUP BY entity, run_id
