-- The records of a raw inventory table, typed.
SELECT
    *,
    stock_units * {{ cents(unit_cost_usd) }} / 100 AS total_inventory_value,
    stock_units <= reorder_point AS needs_reorder
FROM (
    SELECT * REPLACE (
        {{ iso_timestamp(snapshot_date) }} AS snapshot_date,
        coalesce(warehouse, 'Unknown') AS warehouse,
        {{ stripped(coalesce(category, 'Uncategorized')) }} AS category,
        {{ whole_number(stock_units) }} AS stock_units,
        {{ whole_number(reorder_point) }} AS reorder_point,
        {{ two_decimals(unit_cost_usd) }} AS unit_cost_usd,
        coalesce(supplier, 'Unknown') AS supplier
    )
    FROM $1
)
