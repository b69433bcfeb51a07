-- Product activity with each product's rank within its brand.
SELECT
    product_code, product_name, brand, shipment_rows, units_shipped, delayed_rows, last_ship_date,
    warehouses, warehouses_low, stock_units,
    value_cents / 100 AS stock_value_usd,
    rank() OVER (PARTITION BY brand ORDER BY units_shipped DESC) AS brand_rank
FROM {{ product_activity }}
