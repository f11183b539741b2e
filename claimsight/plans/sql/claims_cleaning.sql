-- claims_cleaning: appended to cleaned_tables.sql.
SELECT * FROM claims_clean
