-- uses: patient_conditions
WITH depths AS (
    SELECT *, if(dates > 2, '3+', dates::VARCHAR) AS depth,
           count(DISTINCT patient_id) OVER (PARTITION BY least(dates, 3)) AS depth_patients
    FROM patient_conditions
)
SELECT category, condition, depth, count(*) AS patients, depth_patients,
       round(1000 * count(*) / depth_patients) / 10 AS pct
FROM depths
GROUP BY category, condition, depth, depth_patients
