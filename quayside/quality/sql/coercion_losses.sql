-- The raw dates and numbers that cannot be read.
WITH cells AS (
    SELECT 'shipments_raw' AS table_name, record_no, column_name, raw_value
    FROM shipments_raw UNPIVOT (raw_value FOR column_name IN (
        ship_date, expected_delivery, quantity_units, unit_weight_kg, freight_cost_usd))
    UNION ALL
    SELECT 'inventory_raw', record_no, column_name, raw_value
    FROM inventory_raw UNPIVOT (raw_value FOR column_name IN (
        snapshot_date, stock_units, reorder_point, unit_cost_usd))
)
SELECT
    table_name, column_name, raw_value,
    count(*) AS occurrences,
    min(record_no) AS first_record_no,
    if(column_name IN ('quantity_units', 'stock_units', 'reorder_point'), 'zero', 'null') AS became
FROM cells
WHERE CASE
    WHEN column_name IN ('ship_date', 'expected_delivery', 'snapshot_date')
        THEN {{ iso_timestamp(raw_value) }} IS NULL
    WHEN became = 'zero' THEN try_cast({{ finite_number(raw_value) }} AS BIGINT) IS NULL
    ELSE {{ finite_number(raw_value) }} IS NULL
END
GROUP BY table_name, column_name, raw_value
