WITH targets AS (
    SELECT account_id, t.target_id, t.survey_name
    FROM (SELECT account_id, unnest(survey_targets) AS t FROM crm_accounts)
    WHERE t.modified_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY account_id, t.target_id ORDER BY t.modified_at DESC, t.survey_name NULLS LAST) = 1
), answers AS (
    SELECT account_id, a.target_id, a.question_id, a.question_order, a.question_text,
           coalesce(a.response, regexp_replace(a.number_value::VARCHAR, '\.0$', ''), a.text_value) AS answer,
           a.modified_at AS answered_at
    FROM (SELECT account_id, unnest(survey_answers) AS a FROM crm_accounts)
    WHERE a.question_id IS NOT NULL
    QUALIFY a.modified_at = max(a.modified_at) OVER (PARTITION BY account_id, a.target_id, a.question_id)
)
SELECT DISTINCT * FROM targets JOIN answers USING (account_id, target_id)
