-- Daily totals per route of the records that were reported within 720 hours.
WITH shipments AS (
    SELECT *, ship_date::DATE AS ship_day
    FROM {{ clean_shipments }}
    WHERE coalesce({{ iso_timestamp(extracted_at) }}, ship_date) <= ship_date + INTERVAL 720 HOURS
)
SELECT
    origin_warehouse, dest_warehouse, ship_day,
    total_shipments AS shipment_count,
    total_units_shipped AS total_units,
    total_freight_cost,
    delayed_count AS delayed_shipments
FROM {{ performance_by(origin_warehouse, dest_warehouse, ship_day) }}
