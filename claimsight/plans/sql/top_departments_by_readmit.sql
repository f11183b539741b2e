-- top_departments_by_readmit: appended to cleaned_tables.sql.
, g AS (
    SELECT department, avg(readmit_30day) AS rate, count(readmit_30day) AS n_claims
    FROM master WHERE department IS NOT NULL GROUP BY department
), r AS (
    SELECT CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, department) AS INTEGER) AS rank, * FROM g
)
SELECT rank, department, round_even(CAST(rate * 100 AS DOUBLE) * 100, 0) / 100 AS readmit_rate, n_claims FROM r WHERE rank <= 3
