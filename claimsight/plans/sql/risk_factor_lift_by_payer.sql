-- risk_factor_lift_by_payer: appended to cleaned_tables.sql.
, l AS (
    SELECT payer_type, 'has_diabetes' AS factor,
           100 * COALESCE(avg(CASE WHEN has_diabetes = 0 THEN readmit_30day END), 0) AS a,
           100 * COALESCE(avg(CASE WHEN has_diabetes = 1 THEN readmit_30day END), 0) AS b
    FROM master WHERE payer_type IS NOT NULL GROUP BY payer_type
    UNION ALL SELECT payer_type, 'has_hypertension' AS factor,
           100 * COALESCE(avg(CASE WHEN has_hypertension = 0 THEN readmit_30day END), 0) AS a,
           100 * COALESCE(avg(CASE WHEN has_hypertension = 1 THEN readmit_30day END), 0) AS b
    FROM master WHERE payer_type IS NOT NULL GROUP BY payer_type
    UNION ALL SELECT payer_type, 'is_smoker' AS factor,
           100 * COALESCE(avg(CASE WHEN is_smoker = 0 THEN readmit_30day END), 0) AS a,
           100 * COALESCE(avg(CASE WHEN is_smoker = 1 THEN readmit_30day END), 0) AS b
    FROM master WHERE payer_type IS NOT NULL GROUP BY payer_type
    UNION ALL SELECT payer_type, 'is_high_risk' AS factor,
           100 * COALESCE(avg(CASE WHEN is_high_risk = 0 THEN readmit_30day END), 0) AS a,
           100 * COALESCE(avg(CASE WHEN is_high_risk = 1 THEN readmit_30day END), 0) AS b
    FROM master WHERE payer_type IS NOT NULL GROUP BY payer_type
)
SELECT payer_type, factor, round_even(CAST(a AS DOUBLE) * 100, 0) / 100 AS without, round_even(CAST(b AS DOUBLE) * 100, 0) / 100 AS "with",
       round_even(CAST(100 * (b - a) / greatest(a, 0.001) AS DOUBLE) * 10, 0) / 10 AS lift_pct FROM l
