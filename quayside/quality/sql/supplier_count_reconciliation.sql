-- Each supplier's shipment count in every table that has one.
SELECT
    supplier, raw_rows,
    raw_rows - coalesce(s.total_shipments, 0) AS self_shipments,
    coalesce(s.total_shipments, 0) AS scorecard_shipments,
    coalesce(p.total_shipments, 0) AS performance_shipments,
    coalesce(staged, 0) AS staged_shipments,
    round(p.delivery_rate_pct - s.delivery_rate_pct, 1) AS rate_gap_pct
FROM (
    SELECT coalesce(supplier, 'Unknown') AS supplier, count(*) AS raw_rows
    FROM shipments_raw GROUP BY 1
)
LEFT JOIN {{ supplier_scorecard }} AS s USING (supplier)
LEFT JOIN {{ supplier_performance }} AS p USING (supplier)
LEFT JOIN (SELECT supplier, count(*) AS staged FROM {{ stg_shipments }} GROUP BY 1) USING (supplier)
