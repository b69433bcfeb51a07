-- Batch by batch, the table must come out as if it were built at once.
SELECT * FROM {{ warehouse_inventory_health }}
