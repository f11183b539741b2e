-- visit_based_readmissions: appended to cleaned_tables.sql.
, visits AS (SELECT * FROM claims_clean WHERE patient_id <> 'P0000000000'),
again AS (
    SELECT v.claim_id, min(date_diff('day', v.discharge_date, n.admission_date)) AS days
    FROM visits v JOIN visits n ON n.patient_id = v.patient_id
        AND n.admission_date > v.discharge_date AND n.admission_date <= v.discharge_date + 30
    GROUP BY 1
)
SELECT v.claim_id, v.patient_id, v.department, v.discharge_date,
       CAST(a.days AS INTEGER) AS days_to_readmission,
       CASE WHEN a.days IS NULL THEN 0 ELSE 1 END AS readmitted, v.readmit_30day
FROM visits v LEFT JOIN again a USING (claim_id) WHERE v.discharge_date IS NOT NULL
