-- The gold table per warehouse, without the load time.
SELECT
    warehouse,
    count(DISTINCT product_code) AS total_skus,
    sum(stock_units)::BIGINT AS total_stock_units,
    coalesce(sum({{ cents(total_inventory_value) }}), 0) / 100 AS total_inventory_value,
    count(*) FILTER (needs_reorder) AS skus_needing_reorder,
    round_even(10 * sum(stock_units) / count(*), 0) / 10 AS avg_stock_per_sku,
    round_even(sum({{ cents(unit_cost_usd) }}) / count(unit_cost_usd), 0) / 100 AS avg_unit_cost,
    round_even(1000 * skus_needing_reorder / nullif(total_skus, 0), 0) / 10 AS reorder_alert_pct
FROM {{ clean_inventory }}
GROUP BY warehouse
