-- The scorecard, without the refresh time.
WITH shipments AS {{ clean_shipments }}
SELECT * FROM {{ scorecard_by(supplier) }}
