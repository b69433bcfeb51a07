-- The positions that by 2026-05-25 have gone uncounted for over two of their usual intervals.
WITH gaps AS (
    SELECT
        *,
        counted_on - lag(counted_on) OVER (PARTITION BY warehouse, product_code ORDER BY counted_on)
            AS gap
    FROM (
        SELECT DISTINCT warehouse, product_code, snapshot_date::DATE AS counted_on
        FROM {{ clean_inventory }}
        WHERE warehouse <> 'Unknown' AND product_code IS NOT NULL AND counted_on < DATE '2026-05-25'
    )
)
SELECT
    warehouse, product_code,
    max(counted_on) AS last_counted_on,
    (DATE '2026-05-25' - last_counted_on)::INT AS days_since_count,
    sum(gap) / count(gap) AS usual_interval_days
FROM gaps
GROUP BY warehouse, product_code
HAVING days_since_count > 2 * usual_interval_days
