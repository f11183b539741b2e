-- cleaning_run_stats: appended to cleaned_tables.sql.
SELECT (SELECT count(*) FROM patients_clean) AS total_patients,
       (SELECT count(*) FROM claims_clean) AS total_claims,
       min(admission_date) AS first_admission, max(admission_date) AS last_admission,
       round_even(CAST(avg(charge_amount) AS DOUBLE) * 100, 0) / 100 AS avg_charge,
       round_even(CAST(avg(collection_rate) * 100 AS DOUBLE) * 10, 0) / 10 AS collection_rate_pct,
       round_even(CAST(avg(readmit_30day) * 100 AS DOUBLE) * 10, 0) / 10 AS readmit_rate_pct,
       round_even(CAST(avg(claim_denied) * 100 AS DOUBLE) * 10, 0) / 10 AS denial_rate_pct
FROM master
