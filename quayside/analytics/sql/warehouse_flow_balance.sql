-- The units into, out of and in each warehouse.
WITH sent AS {{ upsert_current_shipments }},
inbound AS (
    SELECT
        dest_warehouse AS warehouse,
        sum(quantity_units) FILTER (status = 'Delivered') AS received,
        sum(quantity_units) FILTER (status <> 'Delivered') AS expected
    FROM sent GROUP BY 1
),
outbound AS (
    SELECT origin_warehouse AS warehouse, sum(quantity_units) AS gone FROM sent GROUP BY 1
),
stocked AS (SELECT warehouse, sum(stock_units) AS held FROM {{ upsert_current_stock }} GROUP BY 1)
SELECT
    warehouse, region_code,
    coalesce(received, 0)::BIGINT AS units_received,
    coalesce(expected, 0)::BIGINT AS units_expected,
    coalesce(gone, 0)::BIGINT AS units_sent,
    units_received + units_expected - units_sent AS net_units,
    coalesce(held, 0)::BIGINT AS stock_units
FROM known_warehouses
FULL JOIN inbound USING (warehouse)
FULL JOIN outbound USING (warehouse)
FULL JOIN stocked USING (warehouse)
