-- The control totals of all that is published from the latest snapshots, without the run id.
WITH latest AS {{ latest_snapshot_names }},
raw_products AS (FROM {{ landed_products }} SEMI JOIN latest USING (snapshot_name)),
raw_shipments AS (FROM {{ landed_shipments }} SEMI JOIN latest USING (snapshot_name)),
raw_inventory AS (FROM {{ landed_inventory }} SEMI JOIN latest USING (snapshot_name))
FROM {{ published_totals }}
