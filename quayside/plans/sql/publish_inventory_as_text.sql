-- Silver inventory with upper-case names and with time and flag as text, without the load time.
SELECT
    record_no AS RECORD_NO,
    run_id AS RUN_ID,
    snapshot_date::VARCHAR AS SNAPSHOT_DATE,
    warehouse AS WAREHOUSE,
    product_code AS PRODUCT_CODE,
    product_name AS PRODUCT_NAME,
    brand AS BRAND,
    category AS CATEGORY,
    stock_units AS STOCK_UNITS,
    reorder_point AS REORDER_POINT,
    unit_cost_usd AS UNIT_COST_USD,
    supplier AS SUPPLIER,
    extracted_at AS EXTRACTED_AT,
    total_inventory_value AS TOTAL_INVENTORY_VALUE,
    if(needs_reorder, 'True', 'False') AS NEEDS_REORDER
FROM {{ clean_inventory }}
