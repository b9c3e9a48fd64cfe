WITH names AS (
    SELECT 'plans' AS source, payer_name AS name FROM plans WHERE payer_name IS NOT NULL
    UNION SELECT 'accounts', code FROM code_lists WHERE list_name = 'payer_account'
), rules AS (
    SELECT row_number() OVER (ORDER BY section, place)::INTEGER AS rule_no, pattern, label
    FROM (SELECT 1 AS section, 1 AS place, '(^| )RX$' AS pattern, 'Pharmacy Benefit' AS label
          UNION ALL SELECT 1, 2, '(?s)COMMUNITY.* OF ', 'State Plans'
          UNION ALL SELECT 2, entry_id, '(^|[^A-Z0-9])' || regexp_escape(code) || '($|[^A-Z0-9])', label
                    FROM code_lists WHERE list_name = 'payer_rule'
          UNION ALL SELECT 3, 1, '^[A-Z]+ (MUTUAL|BENEFITS|ASSURANCE)$', 'Regional Plans')
), folded AS (
    SELECT source, name, coalesce(arg_min(label, rule_no), name) AS payer, min(rule_no) AS rule_no,
           count(rule_no)::INTEGER AS matching_rules
    FROM names LEFT JOIN rules ON regexp_matches(upper(name), pattern)
    GROUP BY source, name
)
SELECT *, EXISTS (FROM folded other WHERE other.source <> folded.source
                  AND upper(trim(other.payer, ' ')) = upper(trim(folded.payer, ' '))) AS in_both
FROM folded
