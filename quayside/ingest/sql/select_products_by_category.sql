-- Valid products under each configured category whose tag they carry.
SELECT category, record_no, run_id, code, product_name, brands, quantity, packaging
FROM products_raw
JOIN fetch_categories ON list_contains(categories_tags, category_tag)
WHERE code <> '' AND product_name <> ''
