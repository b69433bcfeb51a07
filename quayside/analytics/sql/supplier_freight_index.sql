-- Each supplier's freight against the other suppliers' rates on the same routes.
WITH own AS (
    SELECT
        origin_warehouse, dest_warehouse, supplier,
        count(*) AS n, sum(freight_cost_usd) AS freight, sum(quantity_units * unit_weight_kg) AS kg
    FROM {{ clean_shipments }}
    WHERE freight_cost_usd > 0 AND quantity_units > 0 AND unit_weight_kg > 0
    GROUP BY ALL
), compared AS (
    SELECT *, sum(freight) OVER peers / sum(kg) OVER peers AS peer_rate
    FROM own
    WINDOW peers AS (
        PARTITION BY origin_warehouse, dest_warehouse
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
    )
)
SELECT
    supplier,
    sum(n)::BIGINT AS priced_rows,
    coalesce(sum(n) FILTER (peer_rate IS NOT NULL), 0)::BIGINT AS compared_rows,
    sum(freight) FILTER (peer_rate IS NOT NULL) AS freight_usd,
    sum(kg * peer_rate) AS benchmark_usd,
    freight_usd / benchmark_usd AS price_index
FROM compared
GROUP BY supplier
