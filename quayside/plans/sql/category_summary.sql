-- The gold table per category, without the load time.
WITH shipments AS {{ clean_shipments }},
stocked AS (
    SELECT
        category,
        coalesce(sum({{ cents(total_inventory_value) }}), 0) / 100 AS total_stock_value,
        count(DISTINCT product_code) AS total_skus,
        count(*) FILTER (needs_reorder) AS skus_needing_reorder
    FROM {{ clean_inventory }}
    GROUP BY category
)
SELECT
    category, total_shipments, total_units_shipped, total_freight_cost, avg_transit_days,
    total_stock_value, total_skus, skus_needing_reorder
FROM {{ performance_by(category) }} FULL JOIN stocked USING (category)
