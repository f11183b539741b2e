-- feature_standardization_stats: appended to cleaned_tables.sql.
, labelled AS (SELECT * FROM master WHERE readmit_30day IS NOT NULL)
, med AS (
    SELECT median(age) AS m_age, median(bmi) AS m_bmi, median(length_of_stay) AS m_los,
           median(charge_amount) AS m_charge, median(reimbursed_amt) AS m_reimb,
           median(revenue_gap) AS m_gap, median(collection_rate) AS m_rate,
           median(has_diabetes) AS m_diab, median(has_hypertension) AS m_hyp,
           median(is_smoker) AS m_smoke, median(is_high_risk) AS m_risk,
           median(claim_denied) AS m_denied, median(admission_month) AS m_amonth
    FROM labelled
)
, lv AS (
    SELECT list_sort(list_distinct(list(gender))) AS g, list_sort(list_distinct(list(payer_type))) AS p,
           list_sort(list_distinct(list(department))) AS d,
           list_sort(list_distinct(list(bmi_category))) AS b,
           list_sort(list_distinct(list(age_group))) AS a
    FROM labelled
)
, vec AS (
    SELECT list_concat(
               [CAST(COALESCE(labelled.age, m_age) AS DOUBLE), COALESCE(labelled.bmi, m_bmi),
                CAST(COALESCE(length_of_stay, m_los) AS DOUBLE), COALESCE(charge_amount, m_charge),
                COALESCE(reimbursed_amt, m_reimb), COALESCE(revenue_gap, m_gap),
                COALESCE(collection_rate, m_rate), CAST(COALESCE(has_diabetes, m_diab) AS DOUBLE),
                CAST(COALESCE(has_hypertension, m_hyp) AS DOUBLE),
                CAST(COALESCE(is_smoker, m_smoke) AS DOUBLE), CAST(COALESCE(is_high_risk, m_risk) AS DOUBLE),
                CAST(COALESCE(claim_denied, m_denied) AS DOUBLE),
                CAST(COALESCE(admission_month, m_amonth) AS DOUBLE)],
               [CASE WHEN gender = x THEN 1.0 ELSE 0.0 END FOR x IN lv.g[2:]],
               [CASE WHEN payer_type = x THEN 1.0 ELSE 0.0 END FOR x IN lv.p[2:]],
               [CASE WHEN department = x THEN 1.0 ELSE 0.0 END FOR x IN lv.d[2:]],
               [CASE WHEN bmi_category = x THEN 1.0 ELSE 0.0 END FOR x IN lv.b[2:]],
               [CASE WHEN age_group = x THEN 1.0 ELSE 0.0 END FOR x IN lv.a[2:]]) AS f
    FROM labelled, med, lv
)
, names AS (
    SELECT list_concat(
               ['age', 'bmi', 'length_of_stay', 'charge_amount', 'reimbursed_amt', 'revenue_gap',
                'collection_rate', 'has_diabetes', 'has_hypertension', 'is_smoker', 'is_high_risk',
                'claim_denied', 'admission_month'],
               ['gender_' || x FOR x IN lv.g[2:]], ['payer_type_' || x FOR x IN lv.p[2:]],
               ['department_' || x FOR x IN lv.d[2:]], ['bmi_category_' || x FOR x IN lv.b[2:]],
               ['age_group_' || x FOR x IN lv.a[2:]]) AS n
    FROM lv
)
, cells AS (
    SELECT i - 1 AS idx, f[i] AS v FROM vec, range(1, len(f) + 1) t(i)
)
, s AS (
    SELECT idx, avg(v) AS mean, stddev_pop(v) AS std FROM cells GROUP BY idx
)
SELECT CAST(idx AS INTEGER) AS "index", names.n[idx + 1] AS feature, mean, std,
       CASE WHEN std <> 0 THEN std ELSE 1.0 END AS scale
FROM s, names
