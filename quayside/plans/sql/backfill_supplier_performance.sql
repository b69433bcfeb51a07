-- Supplier performance within each landed shipment snapshot.
WITH landed AS {{ landed_shipments }},
shipments AS {{ silver_shipments_of(landed) }}
SELECT * FROM {{ performance_by(snapshot_name, supplier) }}
