-- roc_auc_of_score: appended to cleaned_tables.sql.
, scored AS (
    SELECT CAST(length_of_stay AS DOUBLE) AS s, readmit_30day AS y FROM master
    WHERE readmit_30day IS NOT NULL AND length_of_stay IS NOT NULL
), by_score AS (
    SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
    FROM scored GROUP BY s
), c AS (
    SELECT *, COALESCE(sum(neg) OVER (ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
              AS below FROM by_score
)
SELECT CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + 0.5 * neg)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc
FROM c
