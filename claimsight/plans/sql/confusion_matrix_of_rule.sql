-- confusion_matrix_of_rule: appended to cleaned_tables.sql.
, rule AS (
    SELECT readmit_30day AS y, CASE WHEN length_of_stay > 5 THEN 1 ELSE 0 END AS p
    FROM master WHERE readmit_30day IS NOT NULL
), cells AS (
    SELECT count(*) FILTER (WHERE y = 1 AND p = 1) AS tp, count(*) FILTER (WHERE y = 0 AND p = 1) AS fp,
           count(*) FILTER (WHERE y = 1 AND p = 0) AS fn, count(*) FILTER (WHERE y = 0 AND p = 0) AS tn
    FROM rule
)
SELECT 0 AS actual, 0 AS predicted, CAST(tn AS BIGINT) AS n FROM cells
UNION ALL SELECT 0, 1, CAST(fp AS BIGINT) FROM cells
UNION ALL SELECT 1, 0, CAST(fn AS BIGINT) FROM cells
UNION ALL SELECT 1, 1, CAST(tp AS BIGINT) FROM cells
