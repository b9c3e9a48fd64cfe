-- uses: condition_days
WITH wide AS (
    PIVOT (SELECT DISTINCT patient_id, condition, claim_date FROM condition_days)
    ON condition IN ('developmental_delay', 'behavioral', 'anxiety', 'seizures', 'hydrocephalus', 'hearing_loss',
                     'ear_infection', 'sleep_apnea', 'asthma', 'spinal', 'joint_stiffness', 'carpal_tunnel',
                     'hernia', 'constipation', 'valve_disease', 'hypertension')
    USING count(*) GROUP BY patient_id
)
FROM (SELECT *, list_sum(list_value(*COLUMNS(* EXCLUDE patient_id)))::BIGINT AS total FROM wide)
WHERE total > 0
