-- Shipment figures for every subset of origin region, category and month.
SELECT
    grouping(origin_region, category, ship_month)::INT AS rolled_up,
    origin_region, category, ship_month,
    count(*) AS shipment_rows,
    count(*) FILTER (status = 'Delivered') AS delivered,
    count(*) FILTER (status = 'Delayed') AS delayed,
    sum(quantity_units)::BIGINT AS total_units,
    coalesce(sum({{ cents(freight_cost_usd) }}), 0) / 100 AS total_freight_cost,
    count(DISTINCT supplier) AS suppliers
FROM (
    SELECT *, region_code AS origin_region, date_trunc('month', ship_date)::DATE AS ship_month
    FROM {{ clean_shipments }} LEFT JOIN known_warehouses ON warehouse = origin_warehouse
)
GROUP BY CUBE (origin_region, category, ship_month)
HAVING count(*) > 0
