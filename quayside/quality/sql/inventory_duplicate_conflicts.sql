-- The keys with several counts, compared with the count that is kept.
SELECT
    k.record_no AS kept_record_no, k.warehouse, k.product_code, k.snapshot_date,
    count(*) AS records,
    k.stock_units AS kept_stock_units,
    min(c.stock_units) AS min_stock_units,
    max(c.stock_units) AS max_stock_units,
    count(*) FILTER (
        c.stock_units <> k.stock_units
        OR c.reorder_point <> k.reorder_point
        OR c.unit_cost_usd IS DISTINCT FROM k.unit_cost_usd
    ) AS conflicting_records,
    bool_or(c.needs_reorder <> k.needs_reorder) AS flag_in_doubt
FROM {{ clean_inventory }} AS k
JOIN {{ standard_inventory_of(inventory_raw) }} AS c
    ON c.warehouse = k.warehouse
    AND c.product_code IS NOT DISTINCT FROM k.product_code
    AND c.snapshot_date IS NOT DISTINCT FROM k.snapshot_date
GROUP BY ALL
HAVING count(*) > 1
