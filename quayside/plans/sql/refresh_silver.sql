-- The accounts of cleaning each entity's latest snapshot.
WITH latest AS {{ latest_snapshot_names }},
products AS (FROM {{ landed_products }} SEMI JOIN latest USING (snapshot_name)),
shipments AS (FROM {{ landed_shipments }} SEMI JOIN latest USING (snapshot_name)),
inventory AS (FROM {{ landed_inventory }} SEMI JOIN latest USING (snapshot_name)),
written (entity, rows_out, total_units) AS (
    SELECT 'products', count(*), NULL FROM {{ silver_products_of(products) }}
    UNION ALL
    SELECT 'shipments', count(*), coalesce(sum(quantity_units), 0)
    FROM {{ silver_shipments_of(shipments) }}
    UNION ALL
    SELECT 'inventory', count(*), coalesce(sum(stock_units), 0)
    FROM {{ silver_inventory_of(inventory) }}
)
SELECT
    entity, snapshot_name,
    count(*) AS files,
    count(*) - count(items) AS bad_files,
    coalesce(sum(len(items)), 0)::BIGINT AS rows_in,
    rows_in - rows_out AS rows_removed,
    rows_out,
    total_units::BIGINT AS total_units
FROM latest JOIN {{ parsed_files }} USING (snapshot_name) JOIN written USING (entity)
GROUP BY entity, snapshot_name, rows_out, total_units
