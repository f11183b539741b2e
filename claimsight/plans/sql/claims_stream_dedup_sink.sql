-- claims_stream_dedup_sink: appended to cleaned_tables.sql.
SELECT claim_id, patient_id, admission_date, discharge_date, charge_amount,
       received_at, load_seq
FROM c_dedup
