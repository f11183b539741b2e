-- top_payers_by_gap: appended to cleaned_tables.sql.
, g AS (
    SELECT payer_type, round_even(CAST(COALESCE(sum(revenue_gap), 0) AS DOUBLE) * 100, 0) / 100 AS total_gap,
           round_even(CAST(round_even(CAST(avg(claim_denied) AS DOUBLE) * 100, 0) / 100 * 100 AS DOUBLE) * 10, 0) / 10 AS denial_rate_pct
    FROM master WHERE payer_type IS NOT NULL GROUP BY payer_type
), r AS (
    SELECT CAST(row_number() OVER (ORDER BY total_gap DESC, payer_type) AS INTEGER) AS rank, * FROM g
)
SELECT rank, payer_type, total_gap, denial_rate_pct FROM r WHERE rank <= 3
