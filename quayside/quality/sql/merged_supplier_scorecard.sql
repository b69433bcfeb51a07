-- The scorecard after misspelt supplier names are corrected.
WITH shipments AS (
    SELECT s.* REPLACE (coalesce(m.matched_supplier, s.supplier) AS supplier)
    FROM {{ clean_shipments }} AS s
    LEFT JOIN {{ supplier_name_matches }} AS m ON m.supplier = s.supplier
)
SELECT * FROM {{ scorecard_by(supplier) }}
