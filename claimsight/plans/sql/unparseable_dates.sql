-- unparseable_dates: appended to cleaned_tables.sql.
, bad AS (
    SELECT 'patients' AS source_table, 'registration_date' AS "column", load_seq,
           registration_date AS raw_value FROM patients
    UNION ALL SELECT 'claims', 'admission_date', load_seq, admission_date FROM claims
    UNION ALL SELECT 'claims', 'discharge_date', load_seq, discharge_date FROM claims
)
SELECT * FROM bad WHERE raw_value IS NOT NULL
  AND NOT (regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
           AND try_strptime(raw_value, '%Y-%m-%d') IS NOT NULL)
