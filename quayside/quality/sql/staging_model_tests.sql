-- The rows of the staging views that fail each expectation.
WITH shipments AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (copies > 1) AS shipment_id_unique,
        count(*) FILTER (ship_date IS NULL OR expected_delivery_date IS NULL)
            AS shipment_dates_present,
        count(*) FILTER (transit_days < 0) AS shipment_transit_not_negative,
        count(*) FILTER (status = 'Unknown') AS shipment_status_known,
        count(*) FILTER (supplier NOT IN (FROM known_suppliers)) AS shipment_supplier_listed,
        count(*) FILTER (
            origin_warehouse NOT IN (SELECT warehouse FROM known_warehouses)
            OR dest_warehouse NOT IN (SELECT warehouse FROM known_warehouses)
        ) AS shipment_warehouses_listed
    FROM (SELECT *, count(*) OVER (PARTITION BY shipment_id) AS copies FROM {{ stg_shipments }})
), inventory AS (
    SELECT
        count(*) AS checked_rows,
        count(*) FILTER (copies > 1) AS inventory_key_unique,
        count(*) FILTER (stock_units < 0) AS inventory_stock_not_negative,
        count(*) FILTER (warehouse NOT IN (SELECT warehouse FROM known_warehouses))
            AS inventory_warehouse_listed
    FROM (
        SELECT *, count(*) OVER (PARTITION BY warehouse, product_code, snapshot_date) AS copies
        FROM {{ stg_inventory }}
    )
)
SELECT test_name, checked_rows, failing_rows, failing_rows = 0 AS passed
FROM (
    FROM shipments UNPIVOT (failing_rows FOR test_name IN (COLUMNS('^shipment_')))
    UNION ALL
    FROM inventory UNPIVOT (failing_rows FOR test_name IN (COLUMNS('^inventory_')))
)
