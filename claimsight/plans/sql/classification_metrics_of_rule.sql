-- classification_metrics_of_rule: appended to cleaned_tables.sql.
, rule AS (
    SELECT readmit_30day AS y, CASE WHEN length_of_stay > 5 THEN 1 ELSE 0 END AS p
    FROM master WHERE readmit_30day IS NOT NULL
), cells AS (
    SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
           count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn
    FROM rule
), m AS (
    SELECT *, CASE WHEN tp + fp > 0 THEN tp / CAST(tp + fp AS DOUBLE) ELSE 0 END AS pr,
           CASE WHEN tp + fn > 0 THEN tp / CAST(tp + fn AS DOUBLE) ELSE 0 END AS rc
    FROM cells
)
SELECT CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp, CAST(fn AS BIGINT) AS fn, CAST(tn AS BIGINT) AS tn,
       round_even(CAST(pr AS DOUBLE) * 10000, 0) / 10000 AS "precision", round_even(CAST(rc AS DOUBLE) * 10000, 0) / 10000 AS recall,
       round_even(CAST(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0 END AS DOUBLE) * 10000, 0) / 10000 AS f1,
       round_even(CAST(CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / CAST(tp + fp + fn + tn AS DOUBLE) ELSE 0 END AS DOUBLE) * 10000, 0) / 10000 AS accuracy
FROM m
