-- payer_insurance_mismatch: appended to cleaned_tables.sql.
SELECT insurance_type, payer_type, count(*) AS n_claims,
       round_even(CAST(COALESCE(sum(charge_amount), 0) AS DOUBLE) * 100, 0) / 100 AS total_charged, round_even(CAST(COALESCE(sum(reimbursed_amt), 0) AS DOUBLE) * 100, 0) / 100 AS total_collected,
       round_even(CAST(CASE WHEN sum(charge_amount) <> 0 THEN 100 * sum(reimbursed_amt) / sum(charge_amount) END AS DOUBLE) * 100, 0) / 100 AS collection_pct
FROM master WHERE insurance_type IS NOT NULL AND payer_type IS NOT NULL AND insurance_type <> payer_type
GROUP BY 1, 2
