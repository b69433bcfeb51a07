-- The change between consecutive counts, less the shipments in between.
WITH periods AS (
    SELECT
        warehouse, product_code,
        lag(snapshot_date) OVER counts AS opened_at, snapshot_date AS closed_at,
        lag(stock_units) OVER counts AS opening_units, stock_units AS closing_units, unit_cost_usd
    FROM {{ clean_inventory }}
    WHERE product_code IS NOT NULL AND snapshot_date IS NOT NULL
    WINDOW counts AS (PARTITION BY warehouse, product_code ORDER BY snapshot_date)
    QUALIFY opened_at IS NOT NULL
), shipments AS (FROM {{ upsert_current_shipments }} WHERE quantity_units > 0),
movements (place, code, moved_at, received, sent) AS (
    SELECT dest_warehouse, product_code, expected_delivery, quantity_units, 0
    FROM shipments WHERE status = 'Delivered'
    UNION ALL
    SELECT origin_warehouse, product_code, ship_date, 0, quantity_units FROM shipments
), totals AS (
    SELECT
        periods.*,
        coalesce(sum(received), 0)::BIGINT AS units_in, coalesce(sum(sent), 0)::BIGINT AS units_out
    FROM periods LEFT JOIN movements
        ON place = warehouse AND code = product_code
        AND moved_at >= opened_at AND moved_at < closed_at
    GROUP BY ALL
)
SELECT
    * EXCLUDE (unit_cost_usd),
    closing_units - opening_units - units_in + units_out AS unexplained_units,
    unexplained_units * {{ cents(unit_cost_usd) }} / 100 AS unexplained_usd
FROM totals
