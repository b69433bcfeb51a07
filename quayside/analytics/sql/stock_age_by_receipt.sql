-- Current stock assigned to its latest receipts, and what they leave over.
WITH positions AS (FROM {{ upsert_current_stock }} WHERE stock_units > 0),
assigned AS (
    SELECT
        p.warehouse, p.product_code, s.record_no AS receipt_record_no, s.supplier,
        s.expected_delivery AS received_at,
        least(s.quantity_units, p.stock_units + s.quantity_units - sum(s.quantity_units) OVER (
            PARTITION BY p.warehouse, p.product_code
            ORDER BY s.expected_delivery DESC, s.record_no DESC
        ))::BIGINT AS units_on_hand,
        (epoch_us(p.snapshot_date) - epoch_us(s.expected_delivery)) // 86400000000 AS age_days
    FROM positions p JOIN {{ upsert_current_shipments }} s
        ON s.product_code = p.product_code AND s.dest_warehouse = p.warehouse
    WHERE s.status = 'Delivered' AND s.quantity_units > 0 AND s.expected_delivery < p.snapshot_date
    QUALIFY units_on_hand > 0
)
FROM assigned
UNION ALL
SELECT
    warehouse, product_code, NULL, NULL, NULL,
    (stock_units - coalesce(sum(units_on_hand), 0))::BIGINT AS left_over, NULL
FROM positions LEFT JOIN assigned USING (warehouse, product_code)
GROUP BY warehouse, product_code, stock_units
HAVING left_over > 0
