-- The charges above their route's outer fence.
WITH priced AS (
    SELECT *, {{ cents(freight_cost_usd) }} AS cents
    FROM {{ clean_shipments }}
    WHERE freight_cost_usd > 0
), routes AS (
    SELECT
        origin_warehouse, dest_warehouse,
        count(*) AS route_rows,
        list(cents ORDER BY cents)[ceil(count(*) / 4)::BIGINT] AS q1,
        list(cents ORDER BY cents)[ceil(3 * count(*) / 4)::BIGINT] AS q3
    FROM priced
    GROUP BY origin_warehouse, dest_warehouse
)
SELECT
    record_no, shipment_id, supplier, origin_warehouse, dest_warehouse, freight_cost_usd,
    route_rows,
    q1 / 100 AS q1_usd, q3 / 100 AS q3_usd, (4 * q3 - 3 * q1) / 100 AS fence_usd
FROM priced JOIN routes USING (origin_warehouse, dest_warehouse)
WHERE route_rows >= 20 AND cents > 4 * q3 - 3 * q1
