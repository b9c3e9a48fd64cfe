SELECT DISTINCT * EXCLUDE (public_record),
       lpad(nullif(left(regexp_replace(zip, '[^0-9]', '', 'g'), 5), ''), 5, '0') AS zip5
FROM providers
