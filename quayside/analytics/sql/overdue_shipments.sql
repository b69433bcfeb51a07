-- Open shipments that are past due at the start of 2026-05-25.
WITH overdue AS (
    SELECT
        *, (epoch_us(TIMESTAMP '2026-05-25') - epoch_us(expected_delivery)) // 86400000000 AS late
    FROM {{ upsert_current_shipments }}
    WHERE status NOT IN ('Delivered', 'Unknown') AND expected_delivery < TIMESTAMP '2026-05-25'
)
SELECT
    supplier,
    CASE
        WHEN late < 7 THEN '0-6' WHEN late < 30 THEN '7-29' WHEN late < 90 THEN '30-89' ELSE '90+'
    END AS age_band,
    count(*) AS shipments,
    sum(quantity_units)::BIGINT AS units,
    coalesce(sum({{ cents(freight_cost_usd) }}), 0) / 100 AS freight_usd,
    max(late) AS max_days_overdue
FROM overdue
GROUP BY supplier, age_band
