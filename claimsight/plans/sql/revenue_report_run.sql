-- revenue_report_run: appended to cleaned_tables.sql.
, span AS (
    SELECT date_diff('month', date_trunc('month', min(admission_date)),
                     date_trunc('month', max(admission_date))) + 1 AS n
    FROM master WHERE admission_date IS NOT NULL
)
SELECT 'monthly_trend' AS report, CAST((SELECT COALESCE(n, 0) FROM span) AS BIGINT) AS n_rows
UNION ALL SELECT 'revenue_by_dept', (SELECT count(DISTINCT department) FROM master)
UNION ALL SELECT 'revenue_by_payer', (SELECT count(DISTINCT payer_type) FROM master)
UNION ALL SELECT 'denial_by_dept', (SELECT count(DISTINCT department) FROM master)
UNION ALL SELECT 'denial_by_payer', (SELECT count(DISTINCT payer_type) FROM master)
UNION ALL SELECT 'quarterly_trend', (SELECT count(DISTINCT CAST(year(admission_date) AS VARCHAR) || 'Q' || CAST(quarter(admission_date) AS VARCHAR)) FROM master WHERE admission_date IS NOT NULL)
UNION ALL SELECT 'revenue_by_cpt', (SELECT count(DISTINCT cpt_code) FROM master)
UNION ALL SELECT 'revenue_kpis', 1
