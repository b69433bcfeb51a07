-- Each current shipment with the product version of its time and what is listed of its names.
WITH facts AS {{ upsert_current_shipments }},
versions AS {{ product_change_history }},
chosen AS (
    SELECT
        record_no,
        coalesce(
            max(version_no) FILTER (valid_from_run <= strftime(ship_date, '%Y%m%d_%H%M%S')),
            min(version_no),
            0
        ) AS version_no
    FROM facts LEFT JOIN versions USING (product_code)
    GROUP BY record_no
)
SELECT
    record_no, ship_date, status, quantity_units, freight_cost_usd,
    product_code, version_no, product_name, brand,
    supplier, supplier IN (FROM known_suppliers) AS supplier_listed,
    origin_warehouse, dest_warehouse, o.region_code AS origin_region, d.region_code AS dest_region
FROM facts JOIN chosen USING (record_no)
LEFT JOIN versions USING (product_code, version_no)
LEFT JOIN known_warehouses o ON o.warehouse = origin_warehouse
LEFT JOIN known_warehouses d ON d.warehouse = dest_warehouse
