-- uses: close_listings
SELECT DISTINCT address, name_a, name_b, distance FROM close_listings WHERE name_a < name_b
