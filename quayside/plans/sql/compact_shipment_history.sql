-- The silver shipments per month, as long as each month fits into one file.
SELECT
    date_trunc('month', ship_date)::DATE AS ship_month,
    count(*) AS row_count,
    count(DISTINCT run_id) AS runs,
    sum(quantity_units)::BIGINT AS total_units,
    min(record_no) AS first_record_no,
    max(record_no) AS last_record_no,
    1::BIGINT AS files,
    count(*) AS largest_file_rows
FROM {{ clean_shipments }}
GROUP BY ship_month
