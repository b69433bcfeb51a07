-- The records of a raw shipment table that go somewhere.
SELECT * FROM {{ standard_shipments_of($1) }} WHERE origin_warehouse <> dest_warehouse
