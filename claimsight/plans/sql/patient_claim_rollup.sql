-- patient_claim_rollup: appended to cleaned_tables.sql.
SELECT patient_id, count(*) AS n_rows, count(DISTINCT claim_id) AS n_claims,
       round_even(CAST(COALESCE(sum(charge_amount), 0) AS DOUBLE) * 100, 0) / 100 AS total_charged, round_even(CAST(COALESCE(sum(reimbursed_amt), 0) AS DOUBLE) * 100, 0) / 100 AS total_collected,
       round_even(CAST(COALESCE(sum(revenue_gap), 0) AS DOUBLE) * 100, 0) / 100 AS total_gap, CAST(COALESCE(sum(readmit_30day), 0) AS BIGINT) AS n_readmit,
       min(admission_date) AS first_admission, max(admission_date) AS last_admission
FROM master GROUP BY patient_id
