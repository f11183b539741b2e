-- billing_cleaning: appended to cleaned_tables.sql.
SELECT * FROM billing_clean
