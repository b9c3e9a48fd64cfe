-- uses: name_pairs
SELECT account_id,
       row_number() OVER (PARTITION BY account_id
           ORDER BY len(concat(first_name, last_name)), npi)::INTEGER AS rank, npi
FROM name_pairs
WHERE contains(first_name, given) AND (rest IS NULL OR contains(last_name, rest))
QUALIFY rank <= 5
