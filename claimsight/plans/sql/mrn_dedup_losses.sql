-- mrn_dedup_losses: appended to cleaned_tables.sql.
, firsts AS (
    SELECT patient_id, arg_min(struct_pack(mrn := mrn), load_seq).mrn AS mrn
    FROM patients GROUP BY 1
),
lost_claims AS (
    SELECT patient_id, count(*) AS n, sum(charge_amount) AS charges FROM c_dedup GROUP BY 1
)
SELECT f.patient_id, f.mrn, k.patient_id AS kept_patient_id, COALESCE(c.n, 0) AS n_claims,
       round_even(COALESCE(CAST(c.charges AS DOUBLE), 0) * 100, 0) / 100 AS lost_charges
FROM firsts f
LEFT JOIN p_dedup k ON k.mrn IS NOT DISTINCT FROM f.mrn
LEFT JOIN lost_claims c ON c.patient_id = f.patient_id
WHERE f.patient_id NOT IN (SELECT patient_id FROM patients_clean)
