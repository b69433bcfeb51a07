-- The control totals of the gold tables.
WITH totals (table_name, row_count, units, cents) AS (
    SELECT
        'supplier_performance', count(*), sum(total_units_shipped),
        sum({{ cents(total_freight_cost) }})
    FROM {{ supplier_performance }}
    UNION ALL
    SELECT
        'warehouse_inventory_health', count(*), sum(total_stock_units),
        sum({{ cents(total_inventory_value) }})
    FROM {{ warehouse_inventory_health }}
    UNION ALL
    SELECT 'route_analysis', count(*), sum(total_units), sum({{ cents(total_freight_cost) }})
    FROM {{ route_analysis }}
    UNION ALL
    SELECT
        'category_summary', count(*), sum(total_units_shipped), sum({{ cents(total_freight_cost) }})
    FROM {{ category_summary }}
)
SELECT
    table_name, row_count,
    coalesce(units, 0)::BIGINT AS total_units,
    coalesce(cents, 0) / 100 AS total_usd
FROM totals
