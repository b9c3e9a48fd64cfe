-- uses: unify_claims
SELECT * FROM (
    SELECT *, 'DX' AS code_type, unnest(string_split(dx_codes, '|')) AS code FROM unify_claims
    UNION ALL SELECT *, 'PROC', procedure_code FROM unify_claims
    UNION ALL SELECT *, 'NDC', ndc FROM unify_claims
)
WHERE code IS NOT NULL
