-- uses: patient_conditions
WITH known AS (SELECT DISTINCT condition FROM patient_conditions)
SELECT condition_a, condition_b, count(*) FILTER (a AND b) AS n_both, count(*) FILTER (a AND NOT b) AS n_a_only,
       count(*) FILTER (b AND NOT a) AS n_b_only, count(*) FILTER (NOT a AND NOT b) AS n_neither
FROM (
    SELECT x.condition AS condition_a, y.condition AS condition_b,
           list_contains(held, x.condition) AS a, list_contains(held, y.condition) AS b
    FROM (SELECT list(condition) AS held FROM patient_conditions GROUP BY patient_id), known x, known y
    WHERE x.condition <= y.condition)
GROUP BY ALL
