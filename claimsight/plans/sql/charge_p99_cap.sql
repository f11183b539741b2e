-- charge_p99_cap: appended to cleaned_tables.sql.
SELECT CAST(s.n AS BIGINT) AS n, s.p99,
       CAST((SELECT count(*) FROM c_kept k WHERE k.charge_amount > s.p99) AS BIGINT) AS n_capped
FROM c_stats s
