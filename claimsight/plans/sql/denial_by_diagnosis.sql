-- denial_by_diagnosis: appended to cleaned_tables.sql.
SELECT upper(trim(icd10_primary)) AS icd10_primary, count(claim_denied) AS n_claims,
       CAST(COALESCE(sum(claim_denied), 0) AS BIGINT) AS n_denied,
       round_even(CAST(COALESCE(sum(CASE WHEN claim_denied = 1 THEN charge_amount END), 0) AS DOUBLE) * 100, 0) / 100 AS denied_charges,
       round_even(CAST(COALESCE(sum(charge_amount), 0) AS DOUBLE) * 100, 0) / 100 AS total_charged,
       round_even(CAST(CASE WHEN count(claim_denied) > 0 THEN 100 * sum(claim_denied) / count(claim_denied) END AS DOUBLE) * 100, 0) / 100 AS denial_rate_pct
FROM master WHERE icd10_primary IS NOT NULL GROUP BY 1
