-- final_charges_forecast: appended to cleaned_tables.sql.
, placed AS (
    SELECT strftime(admission_date, '%Y-%m') AS month, COALESCE(charge_amount, 0) AS charge,
           date_diff('month', admission_date, DATE '2024-12-01') AS age,
           greatest(date_diff('month', admission_date, CAST(received_at AS DATE)), 0) AS delay,
           received_at < TIMESTAMP '2025-01-01' AS known
    FROM claims_clean WHERE admission_date < DATE '2025-01-01'
),
delays AS (SELECT unnest(range(1, (SELECT max(age) + 1 FROM placed))) AS k),
factors AS (
    SELECT k, sum(CASE WHEN delay <= k THEN charge ELSE 0 END)
              / nullif(sum(CASE WHEN delay < k THEN charge ELSE 0 END), 0) AS f
    FROM delays JOIN placed ON age >= k AND known GROUP BY k
),
months AS (
    SELECT month, age, COALESCE(sum(charge) FILTER (WHERE known), 0) AS known, sum(charge) AS final
    FROM placed GROUP BY month, age
)
SELECT month, round_even(known * 100, 0) / 100 AS known_charged,
       round_even(known * COALESCE((SELECT product(COALESCE(f, 1)) FROM factors WHERE k > age), 1) * 100, 0)
       / 100 AS estimated_charged,
       round_even(final * 100, 0) / 100 AS final_charged
FROM months
