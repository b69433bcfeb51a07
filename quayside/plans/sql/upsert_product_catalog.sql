-- Each code's first record in its latest run.
SELECT
    product_code, record_no, product_name, brand, quantity, packaging, categories_tags,
    countries_tags, labels_tags,
    min(run_id) OVER (PARTITION BY product_code) AS first_run_id,
    run_id AS last_run_id
FROM {{ standard_products_of(products_raw) }}
WHERE product_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY run_id DESC, record_no) = 1
