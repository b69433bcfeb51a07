-- Where each product's first lot may have gone.
WITH RECURSIVE legs AS (
    SELECT * FROM {{ upsert_current_shipments }}
    WHERE 'Unknown' NOT IN (origin_warehouse, dest_warehouse) AND expected_delivery >= ship_date
), affected AS (
    SELECT * FROM legs
    QUALIFY row_number() OVER (PARTITION BY product_code ORDER BY ship_date, record_no) = 1
    UNION
    SELECT onward.*
    FROM affected JOIN legs AS onward
        ON onward.product_code = affected.product_code
        AND onward.origin_warehouse = affected.dest_warehouse
        AND onward.ship_date >= affected.expected_delivery
)
SELECT
    product_code,
    dest_warehouse AS warehouse,
    min(expected_delivery) AS reached_at,
    count(*) AS affected_shipments,
    sum(quantity_units)::BIGINT AS affected_units
FROM affected
GROUP BY ALL
