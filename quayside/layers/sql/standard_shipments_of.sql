-- The records of a raw shipment table, typed.
SELECT
    *,
    floor((epoch_us(expected_delivery) - epoch_us(ship_date)) / 86400e6)::BIGINT AS transit_days
FROM (
    SELECT * REPLACE (
        {{ whole_number(quantity_units) }} AS quantity_units,
        coalesce(origin_warehouse, 'Unknown') AS origin_warehouse,
        coalesce(dest_warehouse, 'Unknown') AS dest_warehouse,
        coalesce(supplier, 'Unknown') AS supplier,
        CASE WHEN status IN ('Pending', 'Processing', 'In Transit', 'Delayed', 'Delivered')
            THEN status ELSE 'Unknown'
        END AS status,
        {{ iso_timestamp(ship_date) }} AS ship_date,
        {{ iso_timestamp(expected_delivery) }} AS expected_delivery,
        {{ two_decimals(unit_weight_kg) }} AS unit_weight_kg,
        {{ two_decimals(freight_cost_usd) }} AS freight_cost_usd,
        {{ stripped(coalesce(category, 'Uncategorized')) }} AS category
    )
    FROM $1
)
