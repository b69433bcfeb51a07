-- The raw products of all landed snapshots.
SELECT
    * EXCLUDE (item),
    item ->> 'code' AS code,
    item ->> 'product_name' AS product_name,
    item ->> 'brands' AS brands,
    item ->> 'quantity' AS quantity,
    item ->> 'packaging' AS packaging,
    {{ tag_list(item.categories_tags) }} AS categories_tags,
    {{ tag_list(item.countries_tags) }} AS countries_tags,
    {{ tag_list(item.labels_tags) }} AS labels_tags
FROM {{ landed_records }}
WHERE starts_with(snapshot_name, 'products_raw_')
