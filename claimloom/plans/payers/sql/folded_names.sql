SELECT name, coalesce(arg_min(r.label, r.entry_id), name) AS payer
FROM (SELECT payer_name AS name FROM plans UNION SELECT code FROM code_lists WHERE list_name = 'payer_account')
LEFT JOIN code_lists r ON r.list_name = 'payer_rule' AND contains(upper(name), r.code)
GROUP BY name
