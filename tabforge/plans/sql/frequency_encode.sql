WITH n AS (SELECT count(*) AS n FROM irrigation_train),
f AS (
  UNPIVOT (SELECT Soil_Type, Crop_Type, Crop_Growth_Stage, Season, Irrigation_Type, Water_Source, Mulching_Used, Region
           FROM irrigation_train)
  ON COLUMNS(*) INTO NAME column_name VALUE level
), s AS (SELECT column_name, level, count(*) / any_value(n.n) AS share FROM f, n GROUP BY column_name, level)
SELECT t.id,
       s1.share AS Soil_Type, s2.share AS Crop_Type, s3.share AS Crop_Growth_Stage, s4.share AS Season,
       s5.share AS Irrigation_Type, s6.share AS Water_Source, s7.share AS Mulching_Used, s8.share AS Region
FROM irrigation_test t
LEFT JOIN s s1 ON s1.column_name = 'Soil_Type' AND s1.level = t.Soil_Type
LEFT JOIN s s2 ON s2.column_name = 'Crop_Type' AND s2.level = t.Crop_Type
LEFT JOIN s s3 ON s3.column_name = 'Crop_Growth_Stage' AND s3.level = t.Crop_Growth_Stage
LEFT JOIN s s4 ON s4.column_name = 'Season' AND s4.level = t.Season
LEFT JOIN s s5 ON s5.column_name = 'Irrigation_Type' AND s5.level = t.Irrigation_Type
LEFT JOIN s s6 ON s6.column_name = 'Water_Source' AND s6.level = t.Water_Source
LEFT JOIN s s7 ON s7.column_name = 'Mulching_Used' AND s7.level = t.Mulching_Used
LEFT JOIN s s8 ON s8.column_name = 'Region' AND s8.level = t.Region
