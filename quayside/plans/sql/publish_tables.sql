-- The rows and columns of the published tables.
WITH products AS (SELECT *, NULL AS silver_loaded_at FROM {{ clean_products }}),
shipments AS (SELECT *, NULL AS silver_loaded_at FROM {{ clean_shipments }}),
inventory AS (SELECT *, NULL AS silver_loaded_at FROM {{ clean_inventory }}),
supplier_performance AS (SELECT *, NULL AS gold_loaded_at FROM {{ supplier_performance }}),
warehouse_inventory_health AS (
    SELECT *, NULL AS gold_loaded_at FROM {{ warehouse_inventory_health }}
),
route_analysis AS (SELECT *, NULL AS gold_loaded_at FROM {{ route_analysis }}),
category_summary AS (SELECT *, NULL AS gold_loaded_at FROM {{ category_summary }})
SELECT *, sum(row_count) OVER ()::BIGINT AS total_rows
FROM (
    SELECT 'SILVER' AS schema_name, * FROM {{ shape_of(products) }}
    UNION ALL SELECT 'SILVER', * FROM {{ shape_of(shipments) }}
    UNION ALL SELECT 'SILVER', * FROM {{ shape_of(inventory) }}
    UNION ALL SELECT 'GOLD', * FROM {{ shape_of(supplier_performance) }}
    UNION ALL SELECT 'GOLD', * FROM {{ shape_of(warehouse_inventory_health) }}
    UNION ALL SELECT 'GOLD', * FROM {{ shape_of(route_analysis) }}
    UNION ALL SELECT 'GOLD', * FROM {{ shape_of(category_summary) }}
)
