-- Silver products, without the load time.
SELECT
    record_no, run_id, product_code, product_name, brand, quantity, packaging, categories_tags,
    countries_tags, labels_tags
FROM {{ silver_products_of(products_raw) }}
