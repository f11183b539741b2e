-- write_offs_by_status: appended to cleaned_tables.sql.
SELECT billing_status, count(*) AS n_rows, round_even(CAST(COALESCE(sum(write_off_amount), 0) AS DOUBLE) * 100, 0) / 100 AS total_write_off,
       round_even(CAST(COALESCE(sum(charge_amount), 0) AS DOUBLE) * 100, 0) / 100 AS total_charged
FROM master GROUP BY billing_status
