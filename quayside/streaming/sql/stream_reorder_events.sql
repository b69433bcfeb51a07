-- The accepted counts whose reorder flag differs from that of the accepted one before.
WITH accepted AS (
    SELECT * FROM {{ standard_inventory_of(inventory_raw) }}
    WHERE product_code IS NOT NULL AND snapshot_date IS NOT NULL
    QUALIFY snapshot_date > coalesce(max(snapshot_date) OVER (
        PARTITION BY warehouse, product_code
        ORDER BY record_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), TIMESTAMP '-infinity')
)
SELECT
    record_no, warehouse, product_code,
    if(needs_reorder, 'raised', 'cleared') AS event_type,
    snapshot_date, stock_units, reorder_point
FROM accepted
QUALIFY needs_reorder <> lag(needs_reorder, 1, false) OVER (
    PARTITION BY warehouse, product_code ORDER BY record_no)
