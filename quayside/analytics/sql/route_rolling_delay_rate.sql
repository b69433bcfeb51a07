-- Delays and freight of each route over the 28 days up to each day with shipments.
SELECT DISTINCT
    origin_warehouse, dest_warehouse,
    ship_date::DATE AS ship_day,
    count(*) OVER (PARTITION BY origin_warehouse, dest_warehouse, ship_day) AS day_rows,
    count(*) OVER recent AS rows_28d,
    count(*) FILTER (status = 'Delayed') OVER recent AS delayed_28d,
    delayed_28d / rows_28d AS delay_rate_28d,
    avg(freight_cost_usd) OVER recent AS avg_freight_28d
FROM {{ clean_shipments }}
WHERE ship_date IS NOT NULL
WINDOW recent AS (
    PARTITION BY origin_warehouse, dest_warehouse
    ORDER BY ship_date::DATE RANGE BETWEEN INTERVAL 27 DAYS PRECEDING AND CURRENT ROW
)
