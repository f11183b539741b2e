-- quality_audit_log: appended to cleaned_tables.sql.
, n AS (
    SELECT (SELECT count(*) FROM patients) AS p_raw, (SELECT count(*) FROM p_dedup) AS p_dedup,
           (SELECT count(*) FROM claims) AS c_raw, (SELECT count(*) FROM c_dedup) AS c_dedup,
           (SELECT count(*) FROM c_kept) AS c_kept
)
SELECT CAST(step AS INTEGER) AS step, "table", "check", CAST(n_affected AS BIGINT) AS n_affected, action
FROM (
    SELECT 1 AS step, 'patients' AS "table", 'Duplicate MRN' AS "check", p_raw - p_dedup AS n_affected,
           'Keep first, drop rest' AS action FROM n
    UNION ALL SELECT 2, 'patients', 'Age outside [18,95]', (SELECT n_age_filled FROM p_medians),
           'Set to NaN, impute with median'
    UNION ALL SELECT 3, 'patients', 'BMI outside [15.0,60.0]',
           (SELECT count(*) FROM p_dedup WHERE bmi < 15 OR bmi > 60), 'Cap to valid range'
    UNION ALL SELECT 4, 'patients', 'Null BMI', (SELECT n_bmi_filled FROM p_medians), 'Impute with median'
    UNION ALL SELECT 5, 'patients', 'Null state', (SELECT count(*) FROM p_dedup WHERE state IS NULL),
           'Fill with Unknown'
    UNION ALL SELECT 6, 'patients', 'Total removed (dedup)', p_raw - p_dedup,
           'Final: ' || format('{:,}', p_dedup) || ' rows' FROM n
    UNION ALL SELECT 7, 'claims', 'Duplicate claim_id', c_raw - c_dedup, 'Keep first' FROM n
    UNION ALL SELECT 8, 'claims', 'No matching patient', c_dedup - c_kept, 'Drop rows' FROM n
    UNION ALL SELECT 9, 'claims', 'Discharge before admission',
           (SELECT count(*) FROM c_dates WHERE dis0 < adm0), 'Swap dates'
    UNION ALL SELECT 10, 'claims', 'Charge outliers z>4.0',
           (SELECT count(*) FROM c_kept, c_stats s WHERE charge_amount IS NOT NULL AND s.std > 0
              AND abs(charge_amount - s.mean) / s.std > 4), 'Cap to 99th percentile'
    UNION ALL SELECT 11, 'claims', 'Reimbursement > charge',
           (SELECT count(*) FROM c_dates WHERE reimbursed_amt > charge_c), 'Cap to charge amount'
    UNION ALL SELECT 12, 'claims', 'Total removed', c_raw - c_kept,
           'Final: ' || format('{:,}', c_kept) || ' rows' FROM n
    UNION ALL SELECT 13, 'billing', 'No matching claim',
           (SELECT count(*) FROM billing b WHERE NOT EXISTS
              (SELECT 1 FROM claims_clean c WHERE c.claim_id = b.claim_id)), 'Drop rows'
)
