-- Silver inventory, without the load time.
SELECT * FROM {{ silver_inventory_of(inventory_raw) }}
