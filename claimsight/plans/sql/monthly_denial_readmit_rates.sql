-- monthly_denial_readmit_rates: appended to cleaned_tables.sql.
, bounds AS (
    SELECT date_trunc('month', min(admission_date)) AS lo, date_trunc('month', max(admission_date)) AS hi
    FROM master WHERE admission_date IS NOT NULL
), spine AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m FROM bounds
), agg AS (
    SELECT CAST(date_trunc('month', admission_date) AS DATE) AS m, count(*) AS n,
           avg(claim_denied) AS d, avg(readmit_30day) AS r
    FROM master WHERE admission_date IS NOT NULL GROUP BY 1
)
SELECT strftime(spine.m, '%Y-%m') AS month, CAST(COALESCE(n, 0) AS BIGINT) AS n_claims,
       round_even(CAST(100 * d AS DOUBLE) * 100, 0) / 100 AS denial_rate_pct, round_even(CAST(100 * r AS DOUBLE) * 100, 0) / 100 AS readmit_rate_pct
FROM spine LEFT JOIN agg ON spine.m = agg.m
