-- patients_cleaning: appended to cleaned_tables.sql.
SELECT * FROM patients_clean
