-- Reorder points from the demand of the 56 days up to 2026-05-24.
WITH sent AS {{ upsert_current_shipments }},
demand AS (
    SELECT warehouse, product_code, sum(units) AS total, sum(units * units) AS squares
    FROM (
        SELECT origin_warehouse AS warehouse, product_code, sum(quantity_units) AS units
        FROM sent
        WHERE quantity_units > 0 AND ship_date::DATE BETWEEN DATE '2026-03-30' AND DATE '2026-05-24'
        GROUP BY origin_warehouse, product_code, ship_date::DATE
    )
    GROUP BY ALL
), lead_times AS (
    SELECT
        dest_warehouse AS warehouse,
        list(transit_days ORDER BY transit_days)[(count(*) + 1) // 2] AS lead_days
    FROM sent WHERE transit_days >= 0 GROUP BY 1
)
SELECT
    warehouse, product_code, reorder_point,
    coalesce(total, 0) / 56 AS mean_daily_units,
    sqrt(coalesce(56 * squares - total * total, 0)) / 56 AS sd_daily_units,
    lead_days,
    mean_daily_units * lead_days + 1.65 * sd_daily_units * sqrt(lead_days) AS recommended_point
FROM {{ upsert_current_stock }}
LEFT JOIN demand USING (warehouse, product_code)
LEFT JOIN lead_times USING (warehouse)
