-- The gold table per supplier, without the load time.
WITH shipments AS {{ clean_shipments }}
SELECT * FROM {{ performance_by(supplier) }}
