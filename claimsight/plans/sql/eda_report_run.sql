-- eda_report_run: appended to cleaned_tables.sql.
, span AS (
    SELECT date_diff('month', date_trunc('month', min(admission_date)),
                     date_trunc('month', max(admission_date))) + 1 AS n
    FROM master WHERE admission_date IS NOT NULL
)
SELECT 'readmit_by_dept' AS report,
       CAST((SELECT count(DISTINCT department) FROM master) AS BIGINT) AS n_rows
UNION ALL SELECT 'revenue_by_payer', (SELECT count(DISTINCT payer_type) FROM master)
UNION ALL SELECT 'risk_factor_readmit', 4
UNION ALL SELECT 'monthly_revenue', (SELECT COALESCE(n, 0) FROM span)
UNION ALL SELECT 'kpi_snapshot', 1
