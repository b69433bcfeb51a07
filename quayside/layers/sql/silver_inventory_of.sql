-- The first count of each key in a raw inventory table.
SELECT * FROM {{ standard_inventory_of($1) }}
QUALIFY record_no = min(record_no) OVER (PARTITION BY warehouse, product_code, snapshot_date)
