-- The silver rows of all landed shipment files.
WITH landed AS {{ landed_shipments }}
SELECT * EXCLUDE (record_no) FROM {{ silver_shipments_of(landed) }}
