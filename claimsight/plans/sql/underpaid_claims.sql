-- underpaid_claims: appended to cleaned_tables.sql.
, paid AS (
    SELECT * FROM claims_clean
    WHERE claim_denied = 0 AND payer_type IS NOT NULL AND collection_rate IS NOT NULL
),
usual AS (
    SELECT payer_type, cpt_code, avg(collection_rate) AS usual_rate, stddev_samp(collection_rate) AS s
    FROM paid GROUP BY 1, 2
)
SELECT p.claim_id, p.payer_type, p.cpt_code, p.charge_amount, p.reimbursed_amt, u.usual_rate,
       round_even((p.charge_amount * u.usual_rate - p.reimbursed_amt) * 100, 0) / 100 AS shortfall
FROM paid p JOIN usual u ON p.payer_type = u.payer_type AND p.cpt_code = u.cpt_code
WHERE u.s > 0 AND p.collection_rate < u.usual_rate - 4 * u.s
