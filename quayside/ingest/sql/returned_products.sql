-- Every element of a usable response.
SELECT
    response_id, item_no::INT AS item_no, run_id, category, page,
    item ->> 'code' AS code,
    item ->> 'product_name' AS product_name,
    item ->> 'brands' AS brands,
    item ->> 'quantity' AS quantity,
    item ->> 'packaging' AS packaging,
    {{ tag_list(item.categories_tags) }} AS categories_tags,
    {{ tag_list(item.countries_tags) }} AS countries_tags,
    {{ tag_list(item.labels_tags) }} AS labels_tags,
    item ->> 'categories' AS categories
FROM (
    SELECT *, unnest(products) AS item, generate_subscripts(products, 1) AS item_no
    FROM {{ parsed_responses }}
)
