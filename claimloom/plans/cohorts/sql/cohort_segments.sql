-- uses: study_claims, patient_profile, comorbidity_profile
WITH dates AS (
    SELECT patient_id, count(DISTINCT claim_date) FILTER (kind = 'DX') AS dx_dates,
           count(DISTINCT claim_date) FILTER (kind = 'TX') AS tx_dates
    FROM study_claims
    WHERE in_long
    GROUP BY patient_id
)
SELECT patient_id,
       CASE WHEN gender = 'M' AND age <= 5 THEN 'Younger Male' WHEN gender = 'M' AND age > 5 THEN 'Older Male'
            WHEN gender = 'F' THEN 'Female' END AS cohort,
       age, dx_dates, tx_dates,
       CASE WHEN age < 5 THEN '<5' WHEN age <= 10 THEN '5-10' WHEN age > 10 THEN '>10 ' || severity END AS segment
FROM dates
JOIN patient_profile USING (patient_id)
JOIN comorbidity_profile USING (patient_id)
WHERE cohort IS NOT NULL AND (dx_dates >= 1 AND tx_dates >= 2 OR dx_dates >= if(cohort = 'Younger Male', 2, 20))
