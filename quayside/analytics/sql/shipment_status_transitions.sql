-- The changes of status between the sightings of a shipment.
WITH sightings AS (
    SELECT *, {{ iso_timestamp(extracted_at) }} AS seen_at
    FROM {{ clean_shipments }}
    WHERE shipment_id IS NOT NULL AND product_code IS NOT NULL AND ship_date IS NOT NULL
        AND status <> 'Unknown' AND seen_at IS NOT NULL
), stays AS (
    SELECT * FROM sightings
    QUALIFY status IS DISTINCT FROM lag(status) OVER (
        PARTITION BY shipment_id, product_code, ship_date ORDER BY seen_at, record_no)
), moves AS (
    SELECT
        supplier,
        lag(status) OVER course AS from_status,
        status AS to_status,
        (epoch_us(seen_at) - epoch_us(lag(seen_at) OVER course)) / 3600e6 AS took
    FROM stays
    WINDOW course AS (PARTITION BY shipment_id, product_code, ship_date ORDER BY seen_at, record_no)
)
SELECT
    supplier, from_status, to_status,
    count(*) AS transitions, avg(took) AS avg_hours, max(took) AS max_hours
FROM moves
WHERE from_status IS NOT NULL
GROUP BY ALL
