-- uses: condition_date_matrix
SELECT *, list_sum(list_value(*COLUMNS(* EXCLUDE patient_id)))::INTEGER AS total
FROM (SELECT patient_id, (COLUMNS(* EXCLUDE (patient_id, total)) > 0)::INTEGER FROM condition_date_matrix)
