-- Cleaned patients, claims, billing and master from the raw views patients, claims and
-- billing, written in DuckDB SQL as an independent statement of the cleaning rules.
-- Later files append further CTEs (starting with a comma) and a final SELECT.
WITH
p_dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY mrn ORDER BY load_seq) AS rn FROM patients)
    WHERE rn = 1
),
p_medians AS (
    SELECT median(CASE WHEN age BETWEEN 18 AND 95 THEN age END) AS age_median,
           median(CASE WHEN bmi < 15 THEN 15.0 WHEN bmi > 60 THEN 60.0 ELSE bmi END)
               AS bmi_median,
           count(*) FILTER (WHERE age IS NULL OR age NOT BETWEEN 18 AND 95) AS n_age_filled,
           count(*) FILTER (WHERE bmi IS NULL) AS n_bmi_filled
    FROM p_dedup
),
p_step AS (
    SELECT d.*,
           CAST(COALESCE(CASE WHEN d.age BETWEEN 18 AND 95 THEN d.age END,
                         CAST(trunc(m.age_median) AS INTEGER)) AS INTEGER) AS age_c,
           round_even(CAST(COALESCE(CASE WHEN d.bmi < 15 THEN 15.0 WHEN d.bmi > 60 THEN 60.0
                                         ELSE d.bmi END, m.bmi_median) AS DOUBLE) * 10, 0)
               / 10 AS bmi_c
    FROM p_dedup d, p_medians m
),
patients_clean AS (
    SELECT patient_id, mrn, name, age_c AS age,
           CASE upper(regexp_replace(gender, '^[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{0B}\x{1C}-\x{1F}\x{85}]+$', '', 'g'))
               WHEN 'M' THEN 'M' WHEN 'F' THEN 'F' ELSE 'Unknown' END AS gender,
           COALESCE(state, 'Unknown') AS state, insurance_type, bmi_c AS bmi,
           has_diabetes, has_hypertension, is_smoker,
           CASE WHEN regexp_full_match(registration_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(registration_date, '%Y-%m-%d') AS DATE) END
               AS registration_date,
           CASE WHEN has_diabetes = 1 OR has_hypertension = 1 OR is_smoker = 1 OR age_c >= 65
                THEN 1 ELSE 0 END AS is_high_risk,
           CASE WHEN bmi_c > 0 AND bmi_c <= 18.5 THEN 'Underweight'
                WHEN bmi_c > 18.5 AND bmi_c <= 25 THEN 'Normal'
                WHEN bmi_c > 25 AND bmi_c <= 30 THEN 'Overweight'
                WHEN bmi_c > 30 AND bmi_c <= 100 THEN 'Obese' END AS bmi_category,
           CASE WHEN age_c > 17 AND age_c <= 30 THEN '18-30'
                WHEN age_c > 30 AND age_c <= 45 THEN '31-45'
                WHEN age_c > 45 AND age_c <= 60 THEN '46-60'
                WHEN age_c > 60 AND age_c <= 75 THEN '61-75'
                WHEN age_c > 75 AND age_c <= 96 THEN '76+' END AS age_group,
           load_seq
    FROM p_step
),
c_dedup AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY load_seq) AS rn FROM claims)
    WHERE rn = 1
),
c_kept AS (
    SELECT * FROM c_dedup WHERE patient_id IN (SELECT patient_id FROM patients_clean)
),
c_stats AS (
    SELECT quantile_cont(charge_amount, 0.99) AS p99, avg(charge_amount) AS mean,
           stddev_samp(charge_amount) AS std, count(charge_amount) AS n
    FROM c_kept WHERE charge_amount IS NOT NULL
),
c_dates AS (
    SELECT k.*,
           CASE WHEN regexp_full_match(admission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(admission_date, '%Y-%m-%d') AS DATE) END AS adm0,
           CASE WHEN regexp_full_match(discharge_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN CAST(try_strptime(discharge_date, '%Y-%m-%d') AS DATE) END AS dis0,
           round_even(CAST(CASE WHEN k.charge_amount > s.p99 THEN s.p99
                                ELSE k.charge_amount END AS DOUBLE) * 100, 0) / 100 AS charge_c
    FROM c_kept k, c_stats s
),
c_step AS (
    SELECT *,
           CASE WHEN dis0 < adm0 THEN dis0 ELSE adm0 END AS adm,
           CASE WHEN dis0 < adm0 THEN adm0 ELSE dis0 END AS dis,
           CASE WHEN reimbursed_amt IS NULL THEN charge_c
                WHEN charge_c IS NULL THEN reimbursed_amt
                WHEN reimbursed_amt < charge_c THEN reimbursed_amt ELSE charge_c END AS reimb_c
    FROM c_dates
),
claims_clean AS (
    SELECT claim_id, patient_id, department, COALESCE(icd10_primary, 'Z99.9') AS icd10_primary,
           cpt_code, adm AS admission_date, dis AS discharge_date,
           CAST(CASE WHEN date_diff('day', adm, dis) < 0 THEN 0
                     WHEN date_diff('day', adm, dis) > 180 THEN 180
                     ELSE date_diff('day', adm, dis) END AS INTEGER) AS length_of_stay,
           payer_type, charge_c AS charge_amount, reimb_c AS reimbursed_amt,
           claim_denied, readmit_30day, attending_dept,
           round_even((charge_c - reimb_c) * 100, 0) / 100 AS revenue_gap,
           CASE WHEN charge_c <> 0 THEN round_even(reimb_c / charge_c * 10000, 0) / 10000 END
               AS collection_rate,
           CAST(year(adm) AS INTEGER) AS admission_year,
           CAST(month(adm) AS INTEGER) AS admission_month,
           CAST(year(adm) AS VARCHAR) || 'Q' || CAST(quarter(adm) AS VARCHAR) AS admission_quarter,
           received_at, load_seq
    FROM c_step
),
billing_clean AS (
    SELECT claim_id, billing_status,
           CAST(trunc(CASE WHEN payment_delay_days < 0 THEN 0 ELSE payment_delay_days END)
                AS INTEGER) AS payment_delay_days,
           write_off_amount, load_seq
    FROM billing WHERE claim_id IN (SELECT claim_id FROM claims_clean)
),
p_by_id AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY load_seq) AS rn
        FROM patients_clean)
    WHERE rn = 1
),
master AS (
    SELECT c.claim_id, c.patient_id, c.department, c.icd10_primary, c.cpt_code,
           c.admission_date, c.discharge_date, c.length_of_stay, c.payer_type,
           c.charge_amount, c.reimbursed_amt, c.claim_denied, c.readmit_30day,
           c.attending_dept, c.revenue_gap, c.collection_rate, c.admission_year,
           c.admission_month, c.admission_quarter,
           p.age, p.gender, p.state, p.insurance_type, p.bmi, p.has_diabetes,
           p.has_hypertension, p.is_smoker, p.is_high_risk, p.bmi_category, p.age_group,
           b.billing_status, b.payment_delay_days, b.write_off_amount,
           b.load_seq AS billing_row_id
    FROM claims_clean c
    LEFT JOIN p_by_id p ON c.patient_id = p.patient_id
    LEFT JOIN billing_clean b ON c.claim_id = b.claim_id
)
