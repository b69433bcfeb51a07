-- The unbroken series of low counts of each position.
WITH counts AS (
    SELECT
        *,
        lead(snapshot_date) OVER history AS next_at,
        row_number() OVER history - row_number() OVER (
            PARTITION BY warehouse, product_code, needs_reorder ORDER BY snapshot_date) AS spell
    FROM {{ clean_inventory }}
    WHERE product_code IS NOT NULL AND snapshot_date IS NOT NULL
    WINDOW history AS (PARTITION BY warehouse, product_code ORDER BY snapshot_date)
)
SELECT
    warehouse, product_code,
    min(snapshot_date) AS started_at,
    max(snapshot_date) AS last_low_at,
    last(next_at ORDER BY snapshot_date) AS recovered_at,
    count(*) AS low_counts,
    count(*) FILTER (stock_units <= 0) AS stockout_counts,
    min(stock_units) AS min_stock_units
FROM counts
WHERE needs_reorder
GROUP BY warehouse, product_code, spell
