-- The records of a raw product table with tidy text and flat tags.
SELECT
    * EXCLUDE (code, brands) REPLACE (
        {{ stripped(coalesce(product_name, 'Unknown')) }} AS product_name,
        {{ stripped(coalesce(quantity, 'Unknown')) }} AS quantity,
        {{ stripped(coalesce(packaging, 'Unknown')) }} AS packaging,
        {{ flat_tags(categories_tags) }} AS categories_tags,
        {{ flat_tags(countries_tags) }} AS countries_tags,
        {{ flat_tags(labels_tags) }} AS labels_tags
    ),
    code AS product_code,
    {{ stripped(coalesce(brands, 'Unknown')) }} AS brand
FROM $1
