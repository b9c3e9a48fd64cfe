-- uses: patient_conditions
SELECT row_number() OVER (ORDER BY count(*) DESC, combination)::INTEGER AS rank, combination, size, count(*) AS patients
FROM (
    SELECT string_agg(DISTINCT condition, '|' ORDER BY condition) AS combination,
           count(DISTINCT condition)::INTEGER AS size
    FROM patient_conditions GROUP BY patient_id)
GROUP BY combination, size
QUALIFY rank <= 20
