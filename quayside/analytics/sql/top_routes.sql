-- The first ten routes by each metric.
SELECT
    metric,
    row_number() OVER (
        PARTITION BY metric ORDER BY metric_value DESC, origin_warehouse, dest_warehouse
    )::INT AS route_rank,
    origin_warehouse, dest_warehouse, route, metric_value
FROM {{ route_analysis }}
UNPIVOT (
    metric_value
    FOR metric IN (shipment_count, total_freight_cost, avg_freight_cost, delayed_shipments)
)
QUALIFY route_rank <= 10
