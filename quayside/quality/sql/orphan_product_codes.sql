-- The codes in use that the catalog lacks.
WITH orphans AS (
    SELECT
        product_code,
        count(*) FILTER (shipped) AS shipment_rows,
        count(*) FILTER (NOT shipped) AS inventory_rows
    FROM (
        SELECT product_code, true AS shipped FROM {{ clean_shipments }}
        UNION ALL SELECT product_code, false FROM {{ clean_inventory }}
    )
    ANTI JOIN products_raw ON code = product_code
    WHERE product_code IS NOT NULL
    GROUP BY product_code
)
SELECT
    *,
    (
        SELECT code FROM products_raw
        WHERE nullif(ltrim({{ stripped(code) }}, '0'), '')
            = ltrim({{ stripped(product_code) }}, '0')
        GROUP BY code ORDER BY count(*) DESC, code LIMIT 1
    ) AS suggested_code
FROM orphans
