-- uses: cleaned_records
SELECT account_id, npi, score, same_zip
FROM (
    SELECT a.source_id::BIGINT AS account_id, p.source_id AS npi, coalesce(a.zip = p.zip, false) AS same_zip,
           0.5 * (1 - levenshtein(a.clean_name, p.clean_name) / greatest(len(a.clean_name), len(p.clean_name)))
           + 0.3 * if(a.clean_address = '' OR p.clean_address = '', 0,
               1 - levenshtein(a.clean_address, p.clean_address) / greatest(len(a.clean_address), len(p.clean_address)))
           + if(same_zip, 0.2, 0) AS score
    FROM (FROM cleaned_records WHERE source = 'crm' AND clean_name <> '') a
    JOIN (FROM cleaned_records WHERE source = 'claims' AND clean_name <> '') p
      ON a.zip = p.zip OR left(a.clean_name, 6) = left(p.clean_name, 6))
WHERE round(score, 9) > 0.7
QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY round(score, 9) DESC, npi) = 1
