-- median_imputation_values: appended to cleaned_tables.sql.
SELECT age_median, CAST(trunc(age_median) AS INTEGER) AS age_fill,
       CAST(n_age_filled AS BIGINT) AS n_age_filled, bmi_median,
       CAST(n_bmi_filled AS BIGINT) AS n_bmi_filled
FROM p_medians
