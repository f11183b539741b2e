-- payer_leakage: appended to cleaned_tables.sql.
, g AS (
    SELECT payer_type, round_even(CAST(COALESCE(sum(charge_amount), 0) AS DOUBLE) * 100, 0) / 100 AS total_charged,
       round_even(CAST(COALESCE(sum(reimbursed_amt), 0) AS DOUBLE) * 100, 0) / 100 AS total_collected, round_even(CAST(COALESCE(sum(revenue_gap), 0) AS DOUBLE) * 100, 0) / 100 AS total_gap,
       round_even(CAST(avg(collection_rate) AS DOUBLE) * 100, 0) / 100 AS avg_collection, count(*) AS n_claims,
       round_even(CAST(avg(claim_denied) AS DOUBLE) * 100, 0) / 100 AS denial_rate,
           round_even(CAST(avg(payment_delay_days) AS DOUBLE) * 100, 0) / 100 AS avg_payment_delay
    FROM master WHERE payer_type IS NOT NULL GROUP BY payer_type
)
SELECT *, round_even(CAST(avg_collection * 100 AS DOUBLE) * 10, 0) / 10 AS avg_collection_pct, round_even(CAST(denial_rate * 100 AS DOUBLE) * 10, 0) / 10 AS denial_rate_pct,
       round_even(CAST(CASE WHEN total_charged <> 0 THEN 100 * total_gap / total_charged END AS DOUBLE) * 10, 0) / 10 AS leakage_pct FROM g
