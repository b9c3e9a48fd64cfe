-- uses: workplaces
WITH reasons AS (
    SELECT entity_id, count(*) AS candidates,
           CASE WHEN count(*) = 1 THEN 'only' WHEN count(*) FILTER (same_specialty) = 1 THEN 'specialty'
                ELSE 'latest' END AS reason
    FROM workplaces GROUP BY entity_id
)
SELECT entity_id, parent_id, org_name, candidates, reason
FROM workplaces JOIN reasons USING (entity_id)
WHERE reason <> 'specialty' OR same_specialty
QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY modified_at DESC NULLS LAST, parent_id) = 1
