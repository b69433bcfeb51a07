-- What is under way to each warehouse on each shipping day.
WITH sent AS {{ upsert_current_shipments }}
SELECT dest_warehouse, report_day, count(*) AS shipments, sum(quantity_units)::BIGINT AS units
FROM sent
JOIN (SELECT DISTINCT ship_date::DATE AS report_day FROM sent)
    ON ship_date::DATE <= report_day AND expected_delivery::DATE > report_day
GROUP BY ALL
