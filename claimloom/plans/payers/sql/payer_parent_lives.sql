-- uses: unify_claims, patient_payer_spine
WITH owners AS (
    SELECT plan_id, max(parent_id)::VARCHAR AS parent, max(insurance_segment) AS segment FROM plans GROUP BY plan_id
), members AS (
    SELECT plan_id, patient_id AS life FROM unify_claims
    UNION ALL BY NAME SELECT plan_id, patient_id FROM patient_payer_spine
), cells AS (
    SELECT ['PARENT_SEGMENT', 'PARENT', 'SEGMENT', 'NATIONAL'][grouping(owner, line) + 1] AS level,
           coalesce(owner, 'ALL') AS parent, coalesce(line, 'ALL') AS segment,
           count(DISTINCT life) AS lives, count(patient_id) AS patients
    FROM (SELECT *, coalesce(parent, 'Unknown') AS owner, coalesce(segment, 'Unknown') AS line
          FROM members LEFT JOIN owners USING (plan_id))
    GROUP BY CUBE (owner, line)
)
SELECT level, parent, (SELECT max(parent_name) FROM plans WHERE parent_id::VARCHAR = parent) AS parent_name, segment,
       lives, patients, dense_rank() OVER (PARTITION BY level ORDER BY lives DESC)::INTEGER AS lives_rank
FROM cells WHERE lives + patients > 0
