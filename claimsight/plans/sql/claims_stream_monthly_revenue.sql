-- claims_stream_monthly_revenue: appended to cleaned_tables.sql.
, dated AS (
    SELECT *, CASE WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(admission_date, '%Y-%m-%d') AS DATE) END AS adm
    FROM c_dedup
)
SELECT strftime(adm, '%Y-%m') AS month, count(*) AS n_claims,
       round_even(CAST(COALESCE(sum(charge_amount), 0) AS DOUBLE) * 100, 0) / 100 AS total_charged,
       round_even(CAST(COALESCE(sum(reimbursed_amt), 0) AS DOUBLE) * 100, 0) / 100 AS total_reimbursed
FROM dated WHERE adm IS NOT NULL GROUP BY 1
