-- All landed products, with flat tags.
SELECT * EXCLUDE (record_no) REPLACE (
    {{ flat_tags(categories_tags) }} AS categories_tags,
    {{ flat_tags(countries_tags) }} AS countries_tags,
    {{ flat_tags(labels_tags) }} AS labels_tags
)
FROM {{ landed_products }}
