-- The control totals of the ten objects built from raw_products, raw_shipments and raw_inventory.
WITH shipments AS {{ silver_shipments_of(raw_shipments) }},
inventory AS {{ silver_inventory_of(raw_inventory) }},
totals (schema_name, object_name, row_count, units) AS (
    SELECT 'SILVER', 'SHIPMENTS', count(*), sum(quantity_units) FROM shipments
    UNION ALL
    SELECT 'SILVER', 'INVENTORY', count(*), sum(stock_units) FROM inventory
    UNION ALL
    SELECT 'SILVER', 'STG_SHIPMENTS', count(*), sum(quantity_units)
    FROM shipments WHERE shipment_id IS NOT NULL AND freight_cost_usd > 0
    UNION ALL
    SELECT 'SILVER', 'STG_INVENTORY', count(*), sum(stock_units)
    FROM inventory WHERE product_code IS NOT NULL
    UNION ALL
    SELECT
        'GOLD', unnest(['SUPPLIER_PERFORMANCE', 'SUPPLIER_SCORECARD']),
        count(DISTINCT supplier), sum(quantity_units)
    FROM shipments
    UNION ALL
    SELECT 'GOLD', 'WAREHOUSE_INVENTORY_HEALTH', count(DISTINCT warehouse), sum(stock_units)
    FROM inventory
    UNION ALL
    SELECT
        'GOLD', 'ROUTE_ANALYSIS',
        count(DISTINCT (origin_warehouse, dest_warehouse)), sum(quantity_units)
    FROM shipments
    UNION ALL
    SELECT 'GOLD', 'CATEGORY_SUMMARY', count(DISTINCT category), sum(quantity_units)
    FROM (
        SELECT category, quantity_units FROM shipments UNION ALL SELECT category, 0 FROM inventory
    )
)
SELECT schema_name, object_name, row_count, coalesce(units, 0)::BIGINT AS total_units FROM totals
UNION ALL
SELECT 'SILVER', 'PRODUCTS', count(*), NULL FROM {{ silver_products_of(raw_products) }}
