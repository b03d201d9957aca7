WITH c AS (SELECT Irrigation_Need, count(*) AS n FROM irrigation_train GROUP BY Irrigation_Need)
SELECT Irrigation_Need, n, n / sum(n) OVER () AS share,
       CAST(row_number() OVER (ORDER BY n DESC, Irrigation_Need ASC NULLS FIRST) AS INTEGER) AS rank
FROM c
