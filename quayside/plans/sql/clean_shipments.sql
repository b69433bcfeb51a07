-- Silver shipments, without the load time.
SELECT * FROM {{ silver_shipments_of(shipments_raw) }}
