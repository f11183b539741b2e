-- top_departments_by_denial: appended to cleaned_tables.sql.
, g AS (
    SELECT department, sum(claim_denied) / nullif(count(claim_denied), 0) AS rate
    FROM master WHERE department IS NOT NULL GROUP BY department
), r AS (
    SELECT CAST(row_number() OVER (ORDER BY rate DESC NULLS LAST, department) AS INTEGER) AS rank, * FROM g
)
SELECT rank, department, round_even(CAST(100 * rate AS DOUBLE) * 100, 0) / 100 AS denial_rate_pct FROM r WHERE rank <= 3
