-- The units sent each way between two warehouses.
WITH routes AS (
    SELECT origin_warehouse AS origin, dest_warehouse AS dest, sum(quantity_units)::BIGINT AS units
    FROM {{ upsert_current_shipments }}
    WHERE quantity_units > 0 AND 'Unknown' NOT IN (origin_warehouse, dest_warehouse)
    GROUP BY ALL
)
SELECT
    coalesce(there.origin, back.dest) AS warehouse_a,
    coalesce(there.dest, back.origin) AS warehouse_b,
    coalesce(there.units, 0) AS units_a_to_b,
    coalesce(back.units, 0) AS units_b_to_a,
    1 - least(units_a_to_b, units_b_to_a) / greatest(units_a_to_b, units_b_to_a) AS imbalance
FROM (FROM routes WHERE origin < dest) AS there
FULL JOIN (FROM routes WHERE origin > dest) AS back
    ON there.origin = back.dest AND there.dest = back.origin
