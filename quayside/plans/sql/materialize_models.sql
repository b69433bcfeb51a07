-- The control totals of the models.
SELECT
    'stg_shipments' AS model_name, 'SILVER' AS schema_name, 'view' AS materialization,
    count(*) AS row_count, coalesce(sum(quantity_units), 0)::BIGINT AS total_units
FROM {{ stg_shipments }}
UNION ALL
SELECT 'stg_inventory', 'SILVER', 'view', count(*), coalesce(sum(stock_units), 0)::BIGINT
FROM {{ stg_inventory }}
UNION ALL
SELECT
    'supplier_scorecard', 'GOLD', 'table', count(*), coalesce(sum(total_units_shipped), 0)::BIGINT
FROM {{ supplier_scorecard }}
