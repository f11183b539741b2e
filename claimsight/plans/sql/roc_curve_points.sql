-- roc_curve_points: appended to cleaned_tables.sql.
, scored AS (
    SELECT CAST(length_of_stay AS DOUBLE) AS s, readmit_30day AS y FROM master
    WHERE readmit_30day IS NOT NULL AND length_of_stay IS NOT NULL
), by_score AS (
    SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
    FROM scored GROUP BY s
), c AS (
    SELECT s, sum(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
           sum(neg) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp,
           row_number() OVER (ORDER BY s DESC) AS i
    FROM by_score
), k AS (
    SELECT *, lag(tp) OVER (ORDER BY i) AS tpp, lead(tp) OVER (ORDER BY i) AS tpn,
           lag(fp) OVER (ORDER BY i) AS fpp, lead(fp) OVER (ORDER BY i) AS fpn,
           max(i) OVER () AS m
    FROM c
), kept AS (
    SELECT i, tp, fp FROM k
    WHERE i = 1 OR i = m OR tpn - 2 * tp + tpp <> 0 OR fpn - 2 * fp + fpp <> 0
), pts AS (
    SELECT row_number() OVER (ORDER BY i) AS position, tp, fp FROM kept
    UNION ALL SELECT 0, 0, 0
), tot AS (SELECT max(tp) AS p, max(fp) AS n FROM c)
SELECT CAST(position AS INTEGER) AS position,
       CASE WHEN n > 0 THEN fp / CAST(n AS DOUBLE) END AS fpr,
       CASE WHEN p > 0 THEN tp / CAST(p AS DOUBLE) END AS tpr
FROM pts, tot WHERE position % 10 = 0
