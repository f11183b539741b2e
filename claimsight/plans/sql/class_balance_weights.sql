-- class_balance_weights: appended to cleaned_tables.sql.
, c AS (
    SELECT CAST(readmit_30day AS INTEGER) AS label, count(*) AS n_rows FROM master
    WHERE readmit_30day IS NOT NULL GROUP BY 1
)
SELECT label, n_rows, CAST(sum(n_rows) OVER () AS DOUBLE) / (count(*) OVER () * n_rows) AS weight FROM c
