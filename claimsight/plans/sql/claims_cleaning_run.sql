-- claims_cleaning_run: appended to cleaned_tables.sql.
SELECT 'patients_clean' AS output, CAST((SELECT count(*) FROM patients_clean) AS BIGINT) AS n_rows
UNION ALL SELECT 'claims_clean', (SELECT count(*) FROM claims_clean)
UNION ALL SELECT 'billing_clean', (SELECT count(*) FROM billing_clean)
UNION ALL SELECT 'master', (SELECT count(*) FROM master)
UNION ALL SELECT 'quality_log', 13
UNION ALL SELECT 'cleaning_run_stats', 1
