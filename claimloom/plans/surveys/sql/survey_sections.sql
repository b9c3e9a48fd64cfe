-- uses: survey_responses
WITH questions AS (
    SELECT *, coalesce(regexp_matches(question_text, '\p{Lu}') AND NOT regexp_matches(question_text, '\p{Ll}'),
                       false) AS heading
    FROM survey_responses
    QUALIFY row_number() OVER (
        PARTITION BY account_id, target_id, question_id ORDER BY question_order, question_text, answer) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY account_id, target_id ORDER BY question_order, question_id) AS n
    FROM questions
)
SELECT q.account_id, q.target_id, q.question_id,
       row_number() OVER (PARTITION BY q.account_id, q.target_id ORDER BY q.n)::INTEGER AS position,
       h.question_text AS section, q.question_text, q.answer
FROM (FROM numbered WHERE NOT heading) q
ASOF LEFT JOIN (FROM numbered
WHERE heading) h ON h.account_id = q.account_id AND h.target_id = q.target_id AND q.n > h.n
