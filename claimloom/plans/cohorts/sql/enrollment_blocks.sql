WITH spans AS (
    SELECT DISTINCT patient_id, e.start_date, e.end_date
    FROM (SELECT patient_id, unnest(enrollment) AS e FROM patients)
    WHERE e.start_date <= e.end_date
), openings AS (
    SELECT DISTINCT patient_id, start_date AS block_start
    FROM spans s
    WHERE NOT EXISTS (
        FROM spans o
        WHERE o.patient_id = s.patient_id AND o.start_date < s.start_date AND o.end_date >= s.start_date - 1)
)
SELECT s.patient_id, o.block_start, max(s.end_date) AS block_end, count(*) AS spans
FROM spans s
ASOF JOIN openings o ON o.patient_id = s.patient_id AND s.start_date >= o.block_start
GROUP BY 1, 2
