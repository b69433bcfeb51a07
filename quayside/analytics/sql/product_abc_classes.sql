-- Products by their cumulative share of current stock value.
WITH valued AS (
    SELECT product_code, sum({{ cents(total_inventory_value) }}) AS cents
    FROM {{ upsert_current_stock }} GROUP BY 1 HAVING cents > 0
)
SELECT
    product_code,
    cents / 100 AS stock_value_usd,
    row_number() OVER ranking AS value_rank,
    sum(cents) OVER ranking / sum(cents) OVER () AS cumulative_share,
    CASE
        WHEN 100 * (sum(cents) OVER ranking - cents) < 80 * sum(cents) OVER () THEN 'A'
        WHEN 100 * (sum(cents) OVER ranking - cents) < 95 * sum(cents) OVER () THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM valued
WINDOW ranking AS (ORDER BY cents DESC, product_code)
