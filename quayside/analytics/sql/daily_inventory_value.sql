-- Each warehouse's standing counts on each counting day.
WITH counts AS (
    SELECT
        *,
        snapshot_date::DATE AS from_day,
        lead(from_day, 1, DATE 'infinity') OVER (
            PARTITION BY warehouse, product_code ORDER BY snapshot_date) AS to_day
    FROM {{ clean_inventory }}
    WHERE product_code IS NOT NULL AND snapshot_date IS NOT NULL
)
SELECT
    warehouse, report_day,
    count(*) AS skus,
    count(*) FILTER (from_day = report_day) AS skus_counted,
    count(*) FILTER (needs_reorder) AS skus_needing_reorder,
    sum(stock_units)::BIGINT AS stock_units,
    coalesce(sum({{ cents(total_inventory_value) }}), 0) / 100 AS inventory_value_usd
FROM counts
JOIN (SELECT DISTINCT from_day AS report_day FROM counts)
    ON from_day <= report_day AND report_day < to_day
GROUP BY ALL
