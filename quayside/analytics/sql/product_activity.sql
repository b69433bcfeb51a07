-- Each catalog product with the totals of its shipments and its current stock.
SELECT
    record_no, product_code, product_name, brand, last_ship_date,
    coalesce(COLUMNS('_rows$|units|_cents$|^warehouses'), 0)::BIGINT
FROM {{ clean_products }}
LEFT JOIN (
    SELECT
        product_code,
        count(*) AS shipment_rows,
        sum(quantity_units) AS units_shipped,
        count(*) FILTER (status = 'Delayed') AS delayed_rows,
        max(ship_date) AS last_ship_date,
        sum({{ cents(freight_cost_usd) }}) AS freight_cents
    FROM {{ clean_shipments }} GROUP BY 1
) USING (product_code)
LEFT JOIN (
    SELECT
        product_code,
        count(*) AS warehouses,
        count(*) FILTER (needs_reorder) AS warehouses_low,
        sum(stock_units) AS stock_units,
        sum({{ cents(total_inventory_value) }}) AS value_cents
    FROM {{ upsert_current_stock }} GROUP BY 1
) USING (product_code)
WHERE product_code IS NOT NULL
