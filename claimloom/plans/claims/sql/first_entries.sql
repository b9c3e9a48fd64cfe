SELECT list_name, code, arg_min(label, entry_id) AS label FROM code_lists GROUP BY list_name, code
