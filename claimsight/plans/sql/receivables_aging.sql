-- receivables_aging: appended to cleaned_tables.sql.
, latest AS (
    SELECT claim_id, billing_status FROM (
        SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY load_seq DESC) AS rn FROM billing_clean)
    WHERE rn = 1
),
aged AS (
    SELECT c.*, l.billing_status, l.claim_id IS NULL AS unbilled,
           date_diff('day', CAST(c.received_at AS DATE), DATE '2024-12-31') AS days
    FROM claims_clean c LEFT JOIN latest l USING (claim_id)
)
SELECT payer_type,
       CASE WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
            WHEN days <= 120 THEN '91-120' ELSE '121+' END AS age_band,
       count(*) AS n_claims, count(*) FILTER (WHERE unbilled) AS n_unbilled,
       round_even(COALESCE(sum(charge_amount), 0) * 100, 0) / 100 AS open_charges
FROM aged WHERE days >= 0 AND (unbilled OR billing_status IN ('Pending', 'In Appeal'))
GROUP BY 1, 2
