-- What merging the runs from April 2026 on does to each day of the stored history.
WITH counts AS (
    SELECT
        *,
        run_id >= '20260401' AS offered,
        1 = row_number() OVER (
            PARTITION BY warehouse, product_code, snapshot_date ORDER BY offered, record_no
        ) AS kept
    FROM {{ standard_inventory_of(inventory_raw) }}
)
SELECT
    snapshot_date::DATE AS snapshot_day,
    count(*) FILTER (kept AND NOT offered) AS rows_before,
    count(*) FILTER (offered) AS rows_offered,
    count(*) FILTER (kept AND offered) AS rows_inserted,
    count(*) FILTER (kept) AS rows_after,
    (sum(stock_units) FILTER (kept))::BIGINT AS stock_units_after
FROM counts
GROUP BY snapshot_day
