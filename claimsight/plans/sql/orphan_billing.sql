-- orphan_billing: appended to cleaned_tables.sql.
SELECT load_seq, claim_id, billing_status FROM billing b
WHERE NOT EXISTS (SELECT 1 FROM claims_clean c WHERE c.claim_id = b.claim_id)
