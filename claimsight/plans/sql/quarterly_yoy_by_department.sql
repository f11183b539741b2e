-- quarterly_yoy_by_department: appended to cleaned_tables.sql.
, g AS (
    SELECT department, year(admission_date) AS y, quarter(admission_date) AS qn,
           round_even(CAST(COALESCE(sum(reimbursed_amt), 0) AS DOUBLE) * 100, 0) / 100 AS total_collected, count(*) AS n_claims
    FROM master WHERE admission_date IS NOT NULL AND department IS NOT NULL GROUP BY 1, 2, 3
)
SELECT g.department, CAST(g.y AS VARCHAR) || 'Q' || CAST(g.qn AS VARCHAR) AS quarter, g.total_collected,
       g.n_claims, round_even(CAST(CASE WHEN p.total_collected <> 0 THEN 100 * (g.total_collected / p.total_collected - 1) END AS DOUBLE) * 100, 0) / 100 AS yoy_growth_pct
FROM g LEFT JOIN g p ON p.department = g.department AND p.y = g.y - 1 AND p.qn = g.qn
