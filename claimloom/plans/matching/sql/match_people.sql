-- uses: name_pairs
WITH scored AS (
    SELECT account_id, npi,
           CASE WHEN given = first_name AND rest = last_name THEN 3 WHEN coalesce(rest, given) = last_name THEN 2
                WHEN given = first_name THEN 1 END AS score
    FROM name_pairs
)
SELECT account_id, row_number() OVER (PARTITION BY account_id ORDER BY score DESC, npi)::INTEGER AS rank, npi, score
FROM scored
WHERE score IS NOT NULL
QUALIFY rank <= 5
