-- The versions of each product over the runs.
WITH sightings AS (
    SELECT *, [product_name, brand, quantity, packaging] AS attributes
    FROM {{ standard_products_of(products_raw) }}
    WHERE product_code IS NOT NULL
    QUALIFY record_no = min(record_no) OVER (PARTITION BY product_code, run_id)
), changes AS (
    SELECT * FROM sightings
    QUALIFY attributes
        IS DISTINCT FROM lag(attributes) OVER (PARTITION BY product_code ORDER BY run_id)
)
SELECT
    product_code,
    (row_number() OVER runs)::INT AS version_no,
    product_name, brand, quantity, packaging,
    run_id AS valid_from_run,
    lead(run_id) OVER runs AS valid_to_run,
    valid_to_run IS NULL AS is_current
FROM changes
WINDOW runs AS (PARTITION BY product_code ORDER BY run_id)
