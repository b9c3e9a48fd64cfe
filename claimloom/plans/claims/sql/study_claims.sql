-- uses: unify_claims, claim_codes, data_cutoff
WITH hits AS (
    SELECT c.feed, c.claim_id, if(l.label = 'proxy', 'new', l.label) AS label,
           bool_or(c.code_type = 'NDC') AS by_ndc, bool_and(c.code_type = 'PROC') AS procedure_only
    FROM claim_codes c
    JOIN code_lists l ON l.list_name = 'study' AND l.code_type = c.code_type AND l.code = c.code
    WHERE c.result = 'PAID' AND (l.label <> 'proxy' OR c.claim_date >= DATE '2026-03-01')
    GROUP BY 1, 2, 3
)
SELECT h.feed, h.claim_id, h.label,
       CASE WHEN h.label IN ('specific', 'unspecific') THEN 'DX' WHEN h.label = 'new' THEN 'NEW' ELSE 'TX' END AS kind,
       c.patient_id, c.claim_date, if(h.procedure_only, m.rendering_npi, c.npi) AS npi,
       c.org_npi, c.plan_id, c.place, h.by_ndc,
       c.claim_date BETWEEN DATE '2020-08-01' AND d.cutoff AS in_long,
       c.claim_date BETWEEN DATE '2023-08-01' AND d.cutoff AS in_short
FROM hits h
JOIN unify_claims c ON c.feed = h.feed AND c.claim_id = h.claim_id
LEFT JOIN (SELECT DISTINCT medical_event_id, rendering_npi FROM medical_events) m ON m.medical_event_id = h.claim_id,
     data_cutoff d
WHERE h.label IN ('specific', 'unspecific', 'legacy', 'support', 'new')
