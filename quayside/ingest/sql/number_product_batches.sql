-- Valid products, numbered within their run and category.
SELECT
    run_id,
    category AS batch_category,
    row_number() OVER batch AS sequence_no,
    printf('SHP-%05d', row_number() OVER batch) AS shipment_id,
    code AS product_code,
    product_name,
    coalesce(brands, 'Unknown') AS brand,
    coalesce(packaging, 'Unknown') AS packaging,
    coalesce({{ stripped(split_part(categories, ',', 1)) }}, '') AS category
FROM {{ returned_products }}
WHERE code <> '' AND product_name <> ''
WINDOW batch AS (PARTITION BY run_id, category ORDER BY page, response_id, item_no)
