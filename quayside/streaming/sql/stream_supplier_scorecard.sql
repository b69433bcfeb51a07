-- The stream must give the rows of the batch job.
SELECT * FROM {{ supplier_scorecard }}
