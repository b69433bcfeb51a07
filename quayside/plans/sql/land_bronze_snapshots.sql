-- What the snapshot of each raw table and run must hold.
SELECT
    table_name || '_' || run_id AS snapshot_name, table_name, run_id,
    count(*) AS records,
    min(record_no) AS first_record_no,
    max(record_no) AS last_record_no,
    count(*) - count(code) AS null_codes,
    coalesce(sum(length(product_name)), 0)::BIGINT AS name_chars
FROM (
    SELECT 'products_raw' AS table_name, run_id, record_no, code, product_name FROM products_raw
    UNION ALL
    SELECT 'shipments_raw', run_id, record_no, product_code, product_name FROM shipments_raw
    UNION ALL
    SELECT 'inventory_raw', run_id, record_no, product_code, product_name FROM inventory_raw
)
GROUP BY table_name, run_id
