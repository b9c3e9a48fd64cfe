-- uses: condition_matrix
SELECT band, count(*) AS patients, round(1000 * count(*) / (SELECT count(*) FROM condition_matrix)) / 10 AS pct,
       avg(total) AS mean_conditions, median(total) AS median_conditions
FROM (SELECT total, unnest([if(total > 10, '11+', total::VARCHAR), 'All']) AS band FROM condition_matrix)
GROUP BY band
