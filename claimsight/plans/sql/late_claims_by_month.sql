-- late_claims_by_month: appended to cleaned_tables.sql.
, g AS (
    SELECT strftime(admission_date, '%Y-%m') AS month, count(*) AS n_claims,
           count(*) FILTER (WHERE date_diff('day', COALESCE(discharge_date, admission_date),
                                             CAST(received_at AS DATE)) > 90) AS n_late
    FROM claims_clean WHERE admission_date IS NOT NULL GROUP BY 1
)
SELECT month, n_claims, CAST(n_late AS BIGINT) AS n_late, round_even(CAST(100 * n_late / n_claims AS DOUBLE) * 100, 0) / 100 AS late_pct FROM g
