-- Delivery, transit and freight figures of a table named shipments, per the given columns.
SELECT
    $1,
    count(shipment_id) AS total_shipments,
    count(*) FILTER (status = 'Delivered') AS delivered_count,
    count(*) FILTER (status = 'Delayed') AS delayed_count,
    round_even(10 * sum(transit_days) / count(transit_days), 0) / 10 AS avg_transit_days,
    round_even(sum({{ cents(freight_cost_usd) }}) / count(freight_cost_usd), 0) / 100
        AS avg_freight_cost_usd,
    coalesce(sum({{ cents(freight_cost_usd) }}), 0) / 100 AS total_freight_cost,
    sum(quantity_units)::BIGINT AS total_units_shipped,
    round_even(1000 * delivered_count / nullif(total_shipments, 0), 0) / 10 AS delivery_rate_pct
FROM shipments
GROUP BY $1
