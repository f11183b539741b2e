-- high_risk_cohort: appended to cleaned_tables.sql.
SELECT patient_id, mrn, age, has_diabetes, has_hypertension, load_seq
FROM patients_clean WHERE has_diabetes = 1 OR has_hypertension = 1
