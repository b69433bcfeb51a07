-- The cheapest chain of routes between listed warehouses. A price counts thousandths of a cent
-- and adds one per leg, so that of equally cheap chains the shortest has the least.
WITH RECURSIVE direct AS (
    SELECT
        origin_warehouse, dest_warehouse,
        round_even(sum({{ cents(freight_cost_usd) }}) / count(*), 0)::BIGINT AS cents
    FROM {{ clean_shipments }}
    WHERE freight_cost_usd > 0
        AND origin_warehouse IN (SELECT warehouse FROM known_warehouses)
        AND dest_warehouse IN (SELECT warehouse FROM known_warehouses)
    GROUP BY ALL
),
chains (origin_warehouse, dest_warehouse, price) USING KEY (origin_warehouse, dest_warehouse) AS (
    SELECT origin_warehouse, dest_warehouse, 1000 * cents + 1 FROM direct
    UNION ALL
    SELECT c.origin_warehouse, d.dest_warehouse, min(c.price + 1000 * d.cents + 1)
    FROM chains AS c
    JOIN direct AS d
        ON d.origin_warehouse = c.dest_warehouse AND d.dest_warehouse <> c.origin_warehouse
    LEFT JOIN recurring.chains AS known
        ON known.origin_warehouse = c.origin_warehouse AND known.dest_warehouse = d.dest_warehouse
    WHERE known.price IS NULL OR c.price + 1000 * d.cents + 1 < known.price
    GROUP BY c.origin_warehouse, d.dest_warehouse
)
SELECT
    origin_warehouse, dest_warehouse,
    price // 1000 / 100 AS cheapest_cost_usd,
    (price % 1000)::INT AS legs,
    cents / 100 AS direct_cost_usd
FROM chains LEFT JOIN direct USING (origin_warehouse, dest_warehouse)
