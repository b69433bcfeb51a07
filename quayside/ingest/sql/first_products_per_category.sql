-- The valid ones among the first 50 products of each run and category.
SELECT
    run_id, category,
    row_number() OVER (PARTITION BY run_id, category ORDER BY page, response_id, item_no)::INT
        AS fetch_rank,
    response_id, code, product_name
FROM {{ returned_products }}
QUALIFY fetch_rank <= 50 AND code <> '' AND product_name <> ''
