-- Each supplier's grade and rank per month.
WITH shipments AS (
    SELECT *, date_trunc('month', ship_date)::DATE AS ship_month
    FROM {{ clean_shipments }} WHERE ship_date IS NOT NULL
)
SELECT
    supplier, ship_month, total_shipments, delivered, delivery_rate_pct, supplier_grade,
    lag(supplier_grade) OVER (PARTITION BY supplier ORDER BY ship_month) AS previous_grade,
    rank() OVER (PARTITION BY ship_month ORDER BY delivery_rate_pct DESC) AS month_rank
FROM {{ scorecard_by(supplier, ship_month) }}
