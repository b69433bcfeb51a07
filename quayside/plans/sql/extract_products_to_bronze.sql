-- The returned products that have a code and a name.
SELECT * EXCLUDE (categories) FROM {{ returned_products }} WHERE code <> '' AND product_name <> ''
