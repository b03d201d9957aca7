WITH r AS (SELECT export_file, average_utilization AS y, 0.6 * peak_utilization AS p FROM occupancy_exports
           WHERE average_utilization IS NOT NULL AND peak_utilization IS NOT NULL),
g AS (SELECT export_file, y, p FROM r UNION ALL SELECT 'all', y, p FROM r)
SELECT export_file, count(*) AS n, avg((y - p) ^ 2) AS mse, sqrt(avg((y - p) ^ 2)) AS rmse, avg(abs(y - p)) AS mae,
       CASE WHEN var_pop(y) > 0 THEN 1 - sum((y - p) ^ 2) / (var_pop(y) * count(*)) END AS r2
FROM g GROUP BY export_file
