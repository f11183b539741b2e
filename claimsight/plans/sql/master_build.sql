-- master_build: appended to cleaned_tables.sql.
SELECT * FROM master
