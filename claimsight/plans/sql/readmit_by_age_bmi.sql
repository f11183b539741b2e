-- readmit_by_age_bmi: appended to cleaned_tables.sql.
SELECT age_group, bmi_category, count(*) AS n_claims,
       CAST(sum(readmit_30day) AS BIGINT) AS n_readmit,
       round_even(CAST(100 * sum(readmit_30day) / count(*) AS DOUBLE) * 100, 0) / 100 AS readmit_rate_pct
FROM master WHERE readmit_30day IS NOT NULL AND age_group IS NOT NULL AND bmi_category IS NOT NULL
GROUP BY 1, 2
