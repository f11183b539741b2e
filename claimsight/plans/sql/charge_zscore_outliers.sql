-- charge_zscore_outliers: appended to cleaned_tables.sql.
SELECT claim_id, charge_amount, abs(charge_amount - s.mean) / s.std AS z
FROM c_kept, c_stats s
WHERE charge_amount IS NOT NULL AND s.std > 0 AND abs(charge_amount - s.mean) / s.std > 4
