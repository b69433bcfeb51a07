-- How each product's units are shared among its suppliers.
WITH shares AS (
    SELECT
        product_code, supplier,
        sum(quantity_units) AS units,
        units / sum(units) OVER (PARTITION BY product_code) AS part
    FROM {{ clean_shipments }}
    WHERE product_code IS NOT NULL AND quantity_units > 0 AND supplier <> 'Unknown'
    GROUP BY product_code, supplier
)
SELECT
    product_code,
    sum(units)::BIGINT AS total_units,
    count(*) AS supplier_count,
    first(supplier ORDER BY units DESC, supplier) AS top_supplier,
    max(part) AS top_share,
    sum(part * part) AS concentration,
    first(supplier_grade ORDER BY units DESC, supplier) AS top_supplier_grade
FROM shares JOIN {{ supplier_scorecard }} USING (supplier)
GROUP BY product_code
