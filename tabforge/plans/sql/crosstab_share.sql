SELECT Soil_Type, count(*) AS n,
       count(*) FILTER (WHERE Irrigation_Need = 'Low') / count(*) AS Low,
       count(*) FILTER (WHERE Irrigation_Need = 'Medium') / count(*) AS Medium,
       count(*) FILTER (WHERE Irrigation_Need = 'High') / count(*) AS High
FROM irrigation_train GROUP BY Soil_Type
