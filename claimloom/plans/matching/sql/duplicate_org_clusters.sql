-- uses: close_listings
WITH RECURSIVE reach AS (
    SELECT npi, npi AS reached FROM providers WHERE provider_type = 'ORGANIZATION'
    UNION
    SELECT npi, npi_b FROM reach JOIN close_listings ON npi_a = reached
)
SELECT npi, min(reached) AS cluster_npi, count(DISTINCT reached) AS cluster_size FROM reach GROUP BY npi
