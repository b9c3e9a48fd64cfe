-- uses: unify_claims, study_claims
WITH owners AS (
    SELECT plan_id, max(parent_id)::VARCHAR AS parent, max(insurance_segment) AS segment FROM plans GROUP BY plan_id
), members AS (
    SELECT patient_id, plan_id, false AS treated FROM unify_claims
    UNION ALL SELECT patient_id, plan_id, true FROM study_claims WHERE kind = 'TX' AND in_short
), cells AS (
    SELECT ['PARENT_SEGMENT', 'PARENT', 'SEGMENT', 'NATIONAL'][grouping(owner, line) + 1] AS level,
           coalesce(owner, 'ALL') AS parent, coalesce(line, 'ALL') AS segment,
           count(DISTINCT patient_id) AS lives, count(DISTINCT patient_id) FILTER (treated) AS treated_patients
    FROM (SELECT *, coalesce(parent, 'Unknown') AS owner, coalesce(segment, 'Unknown') AS line
          FROM members LEFT JOIN owners USING (plan_id) WHERE plan_id IS NOT NULL)
    GROUP BY CUBE (owner, line)
)
SELECT level, parent, (SELECT max(parent_name) FROM plans WHERE parent_id::VARCHAR = parent) AS parent_name, segment,
       lives, treated_patients, 100 * lives / max(lives) OVER () AS lives_pct
FROM cells WHERE lives > 0
