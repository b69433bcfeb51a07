-- Scorecard figures of a table named shipments, per the given columns.
SELECT
    $1,
    ['D - Poor', 'D - Poor', 'C - Average', 'B - Good', 'A - Excellent']
        [least(floor(delivery_rate_pct / 20)::INT, 4) + 1] AS supplier_grade,
    * EXCLUDE ($1)
FROM (
    SELECT
        $1,
        count(*) AS total_shipments,
        sum(quantity_units)::BIGINT AS total_units_shipped,
        count(*) FILTER (status = 'Delivered') AS delivered,
        count(*) FILTER (status = 'Delayed') AS delayed,
        round(1000 * delivered / count(*)) / 10 AS delivery_rate_pct,
        round(1000 * delayed / count(*)) / 10 AS delay_rate_pct,
        round(10 * sum(transit_days) / count(transit_days)) / 10 AS avg_transit_days,
        round(sum({{ cents(freight_cost_usd) }}) / count(freight_cost_usd)) / 100
            AS avg_freight_cost_usd,
        sum({{ cents(freight_cost_usd) }}) / 100 AS total_freight_spend
    FROM shipments
    GROUP BY $1
)
