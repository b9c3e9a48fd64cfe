-- Reads `occurrences`, with a row for each time that a `word` occurs.
WITH RECURSIVE words AS MATERIALIZED (
    SELECT word, count(*) AS n FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
),
gaps AS MATERIALIZED (
    SELECT word, place, left(word, place) || substr(word, place + 2) AS rest
    FROM (SELECT word, unnest(range(length(word))) AS place FROM words)
),
deletions AS (SELECT word, rest FROM gaps WHERE rest IN (SELECT word FROM words)),
pairs AS (
    SELECT one.word, other.word AS near FROM gaps one JOIN gaps other USING (place, rest) WHERE one.word <> other.word
    UNION SELECT word, rest FROM deletions
    UNION SELECT rest, word FROM deletions
),
best AS (
    SELECT pairs.word, count(*) AS n_near, first(near ORDER BY n DESC, near) AS near, max(n) AS near_n
    FROM pairs JOIN words ON near = words.word
    GROUP BY pairs.word
),
forms AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near,
           if(near_n >= 2 * n, near, NULL) AS form, if(near_n >= 2 * n, near_n, NULL) AS form_n
    FROM words LEFT JOIN best USING (word)
),
roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
