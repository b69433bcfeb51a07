-- Three snapshots for every run, and what cleaning leaves of the latest ones.
WITH runs AS (
    SELECT run_id FROM search_responses
    UNION SELECT run_id FROM shipments_raw
    UNION SELECT run_id FROM inventory_raw
), last_run AS (SELECT max(run_id) AS run_id FROM runs),
products AS {{ extract_products_to_bronze }},
last_shipments AS (FROM shipments_raw SEMI JOIN last_run USING (run_id)),
last_counts AS (FROM inventory_raw SEMI JOIN last_run USING (run_id)),
cleaned (entity, kept) AS (
    SELECT 'products', count(DISTINCT code) FROM products SEMI JOIN last_run USING (run_id)
    UNION ALL SELECT 'shipments', count(*) FROM {{ silver_shipments_of(last_shipments) }}
    UNION ALL SELECT 'inventory', count(*) FROM {{ silver_inventory_of(last_counts) }}
), landed (entity, run_id, size) AS (
    SELECT 'products', run_id, count(*) FROM products GROUP BY run_id
    UNION ALL SELECT 'shipments', run_id, count(*) FROM shipments_raw GROUP BY run_id
    UNION ALL SELECT 'inventory', run_id, count(*) FROM inventory_raw GROUP BY run_id
), snapshots AS (SELECT run_id, unnest(['products', 'shipments', 'inventory']) AS entity FROM runs)
SELECT
    entity || '_raw_' || run_id AS snapshot_name, entity, run_id, coalesce(size, 0) AS records,
    run_id IN (FROM last_run) AS is_latest, if(run_id IN (FROM last_run), kept, NULL) AS silver_rows
FROM snapshots JOIN cleaned USING (entity) LEFT JOIN landed USING (entity, run_id)
