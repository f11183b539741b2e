-- payer_department_leakage: appended to cleaned_tables.sql.
, g AS (
    SELECT payer_type, department, round_even(CAST(COALESCE(sum(charge_amount), 0) AS DOUBLE) * 100, 0) / 100 AS total_charged,
           round_even(CAST(COALESCE(sum(revenue_gap), 0) AS DOUBLE) * 100, 0) / 100 AS total_gap, count(*) AS n_claims
    FROM master WHERE payer_type IS NOT NULL AND department IS NOT NULL GROUP BY 1, 2
)
SELECT *, round_even(CAST(CASE WHEN total_charged <> 0 THEN 100 * total_gap / total_charged END AS DOUBLE) * 10, 0) / 10 AS leakage_pct FROM g
