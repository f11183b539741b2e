-- orphan_claims: appended to cleaned_tables.sql.
SELECT claim_id, patient_id, load_seq FROM c_dedup d
WHERE NOT EXISTS (SELECT 1 FROM patients_clean p WHERE p.patient_id = d.patient_id)
