-- care_episodes: appended to cleaned_tables.sql.
, stays AS (
    SELECT *, COALESCE(discharge_date, admission_date) AS until
    FROM claims_clean WHERE admission_date IS NOT NULL AND patient_id <> 'P0000000000'
),
marked AS (
    SELECT *, COALESCE(admission_date > max(until) OVER (
        PARTITION BY patient_id ORDER BY admission_date, claim_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) AS opens
    FROM stays
),
numbered AS (
    SELECT *, count(*) FILTER (WHERE opens) OVER (
        PARTITION BY patient_id ORDER BY admission_date, claim_id ROWS UNBOUNDED PRECEDING) AS episode
    FROM marked
),
episodes AS (
    SELECT patient_id, min(admission_date) AS first_day, max(until) AS last_day, count(*) AS n_claims,
           count(DISTINCT department) AS n_departments,
           round_even(COALESCE(sum(charge_amount), 0) * 100, 0) / 100 AS total_charged,
           round_even(COALESCE(sum(reimbursed_amt), 0) * 100, 0) / 100 AS total_collected
    FROM numbered GROUP BY patient_id, episode
)
SELECT *, date_diff('day', lag(last_day) OVER (PARTITION BY patient_id ORDER BY first_day), first_day)
       AS days_since_previous
FROM episodes
