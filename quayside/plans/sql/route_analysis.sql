-- The gold table per route, without the load time.
WITH shipments AS {{ clean_shipments }}
SELECT
    origin_warehouse, dest_warehouse,
    total_shipments AS shipment_count,
    total_units_shipped AS total_units,
    avg_freight_cost_usd AS avg_freight_cost,
    total_freight_cost,
    avg_transit_days,
    delayed_count AS delayed_shipments,
    origin_warehouse || ' -> ' || dest_warehouse AS route
FROM {{ performance_by(origin_warehouse, dest_warehouse) }}
