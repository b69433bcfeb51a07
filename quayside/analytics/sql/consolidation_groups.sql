-- Runs of shipments of one supplier and route, each within 24 hours of the last.
WITH marked AS (
    SELECT
        *,
        coalesce(ship_date > INTERVAL 24 HOURS + lag(ship_date) OVER (
            PARTITION BY supplier, origin_warehouse, dest_warehouse ORDER BY ship_date
        ), true)::INT AS opens
    FROM {{ upsert_current_shipments }}
    WHERE 'Unknown' NOT IN (supplier, origin_warehouse, dest_warehouse)
), numbered AS (
    SELECT
        *,
        sum(opens) OVER (
            PARTITION BY supplier, origin_warehouse, dest_warehouse ORDER BY ship_date
        ) AS n
    FROM marked
)
SELECT
    supplier, origin_warehouse, dest_warehouse,
    min(ship_date) AS first_ship_date,
    max(ship_date) AS last_ship_date,
    count(*) AS shipments,
    count(DISTINCT product_code) AS products,
    sum(quantity_units)::BIGINT AS units,
    coalesce(sum({{ cents(freight_cost_usd) }}), 0) / 100 AS freight_usd
FROM numbered
GROUP BY supplier, origin_warehouse, dest_warehouse, n
HAVING count(*) > 1
