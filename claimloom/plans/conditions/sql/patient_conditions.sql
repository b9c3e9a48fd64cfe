-- uses: condition_days
SELECT patient_id, category, condition, count(*) AS dates, min(claim_date) AS first_date, count(*) >= 2 AS confirmed
FROM condition_days
GROUP BY ALL
