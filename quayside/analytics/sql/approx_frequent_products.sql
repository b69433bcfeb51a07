-- The codes of at least half a percent of the records, whose counts come out exact.
SELECT product_code, count(*) AS approx_rows, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM {{ clean_shipments }}
WHERE product_code IS NOT NULL
GROUP BY product_code
QUALIFY 200 * approx_rows >= total_rows
