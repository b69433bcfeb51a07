-- The groups of codes that chains of equal bare codes or descriptions join.
WITH RECURSIVE records AS (
    SELECT DISTINCT
        code,
        ltrim({{ stripped(code) }}, '0') AS bare,
        [{{ ascii_lower(part) }} FOR part IN
            [{{ stripped(coalesce(field, '')) }} FOR field IN [product_name, brands, quantity]]
        ] AS description
    FROM products_raw
    WHERE code IS NOT NULL
), traits AS (
    SELECT DISTINCT code, unnest([[bare], description]) AS trait FROM records WHERE bare <> ''
), links AS (
    SELECT DISTINCT a.code, b.code AS other
    FROM traits AS a JOIN traits AS b USING (trait)
    WHERE NOT list_contains(trait, '')
), reached (product_code, code) AS (
    SELECT code, code FROM records
    UNION
    SELECT product_code, other FROM reached JOIN links USING (code)
)
SELECT product_code, min(code) AS group_code, count(DISTINCT code) AS group_size
FROM reached
GROUP BY product_code
