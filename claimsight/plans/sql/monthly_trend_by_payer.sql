-- monthly_trend_by_payer: appended to cleaned_tables.sql.
, src AS (
    SELECT * FROM master WHERE admission_date IS NOT NULL AND payer_type IS NOT NULL
), bounds AS (
    SELECT date_trunc('month', min(admission_date)) AS lo, date_trunc('month', max(admission_date)) AS hi FROM src
), spine AS (
    SELECT p.payer_type, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS m
    FROM bounds, (SELECT DISTINCT payer_type FROM src) p
), agg AS (
    SELECT payer_type, CAST(date_trunc('month', admission_date) AS DATE) AS m,
           sum(charge_amount) AS c, sum(reimbursed_amt) AS r FROM src GROUP BY 1, 2
), f AS (
    SELECT spine.payer_type, spine.m, COALESCE(c, 0) AS c, COALESCE(r, 0) AS r
    FROM spine LEFT JOIN agg ON spine.m = agg.m AND spine.payer_type = agg.payer_type
), w AS (
    SELECT *, avg(round(r * 100)) OVER (PARTITION BY payer_type ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS roll,
           lag(r) OVER (PARTITION BY payer_type ORDER BY m) AS prev FROM f
)
SELECT payer_type, strftime(m, '%Y-%m') AS month, round_even(CAST(c AS DOUBLE) * 100, 0) / 100 AS charge_amount, round_even(CAST(r AS DOUBLE) * 100, 0) / 100 AS reimbursed_amt,
       round_even(CAST(roll AS DOUBLE), 0) / 100 AS rolling_avg_3m, round_even(CAST(CASE WHEN prev <> 0 THEN 100 * (r / prev - 1) END AS DOUBLE) * 100, 0) / 100 AS mom_growth_pct
FROM w
