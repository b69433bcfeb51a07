-- Product activity per tag.
WITH tags AS (
    SELECT record_no, 'category' AS tag_kind, unnest(categories_tags) AS tag FROM products_raw
    UNION SELECT record_no, 'country', unnest(countries_tags) FROM products_raw
    UNION SELECT record_no, 'label', unnest(labels_tags) FROM products_raw
)
SELECT
    tag_kind, tag,
    count(*) AS products,
    sum(shipment_rows)::BIGINT AS shipment_rows,
    sum(units_shipped)::BIGINT AS units_shipped,
    sum(freight_cents) / 100 AS freight_usd,
    sum(value_cents) / 100 AS stock_value_usd
FROM {{ product_activity }} JOIN tags USING (record_no)
WHERE tag IS NOT NULL
GROUP BY tag_kind, tag
