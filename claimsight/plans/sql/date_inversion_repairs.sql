-- date_inversion_repairs: appended to cleaned_tables.sql.
SELECT claim_id, adm AS admission_date, dis AS discharge_date,
       CAST(CASE WHEN date_diff('day', adm, dis) > 180 THEN 180 ELSE date_diff('day', adm, dis) END
            AS INTEGER) AS length_of_stay,
       length_of_stay AS submitted_stay
FROM c_step WHERE dis0 < adm0
