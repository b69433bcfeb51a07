-- Outcomes per run and category, including the configured categories that a run left out.
WITH pages AS (
    SELECT
        run_id, category,
        count(*) AS responses,
        count(*) FILTER (NOT http_ok) AS http_failures,
        count(*) FILTER (http_ok AND products IS NULL) AS bad_bodies,
        count(products) = 0 AS lost,
        sum(len(products)) AS returned,
        sum(len([p FOR p IN products IF (p ->> 'code') <> '' AND (p ->> 'product_name') <> '']))
            AS kept
    FROM {{ parsed_responses }}
    GROUP BY run_id, category, page
), expected AS (
    SELECT run_id, category FROM search_responses
    UNION
    SELECT run_id, unnest((SELECT list(category) FROM fetch_categories)) FROM search_responses
)
SELECT
    run_id, category,
    coalesce(sum(responses), 0)::BIGINT AS responses,
    coalesce(sum(http_failures), 0)::BIGINT AS http_failures,
    coalesce(sum(bad_bodies), 0)::BIGINT AS bad_bodies,
    count(*) FILTER (lost) AS lost_pages,
    coalesce(sum(returned), 0)::BIGINT AS products_returned,
    coalesce(sum(kept), 0)::BIGINT AS products_valid
FROM expected LEFT JOIN pages USING (run_id, category)
GROUP BY run_id, category
