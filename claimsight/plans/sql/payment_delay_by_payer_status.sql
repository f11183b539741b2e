-- payment_delay_by_payer_status: appended to cleaned_tables.sql.
SELECT payer_type, billing_status, count(*) AS n,
       round_even(CAST(avg(payment_delay_days) AS DOUBLE) * 100, 0) / 100 AS avg_delay,
       CAST(median(payment_delay_days) AS DOUBLE) AS median_delay,
       CAST(max(payment_delay_days) AS INTEGER) AS max_delay
FROM master WHERE payer_type IS NOT NULL AND payment_delay_days IS NOT NULL GROUP BY 1, 2
