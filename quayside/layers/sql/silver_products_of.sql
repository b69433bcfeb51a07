-- The first record of each code in a raw product table.
SELECT * FROM {{ standard_products_of($1) }}
QUALIFY record_no = min(record_no) OVER (PARTITION BY product_code)
