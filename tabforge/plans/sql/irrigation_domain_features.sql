SELECT id,
       Rainfall_mm + Previous_Irrigation_mm AS Water_Available,
       Rainfall_mm + Previous_Irrigation_mm - Soil_Moisture AS Moisture_Deficit,
       Temperature_C * (100 - Humidity) AS Heat_Dryness,
       CASE WHEN Field_Area_hectare IS NULL OR Field_Area_hectare = 0 OR Rainfall_mm IS NULL THEN 0.0
            WHEN isinf(Rainfall_mm / Field_Area_hectare) OR isnan(Rainfall_mm / Field_Area_hectare) THEN 0.0
            ELSE Rainfall_mm / Field_Area_hectare END AS Rainfall_per_Hectare,
       CASE WHEN Field_Area_hectare IS NULL OR Field_Area_hectare = 0 OR Previous_Irrigation_mm IS NULL THEN 0.0
            WHEN isinf(Previous_Irrigation_mm / Field_Area_hectare) OR isnan(Previous_Irrigation_mm / Field_Area_hectare) THEN 0.0
            ELSE Previous_Irrigation_mm / Field_Area_hectare END AS Previous_Irrigation_per_Hectare,
       CASE WHEN Rainfall_mm IS NULL THEN NULL ELSE ln(1 + greatest(Rainfall_mm, 0)) END AS log_Rainfall_mm,
       CASE WHEN Previous_Irrigation_mm IS NULL THEN NULL ELSE ln(1 + greatest(Previous_Irrigation_mm, 0)) END AS log_Previous_Irrigation_mm,
       Temperature_C * Temperature_C AS temp_sq,
       Humidity * Temperature_C AS humidity_x_temp,
       Soil_Moisture * Temperature_C AS moisture_x_temp,
       coalesce(Crop_Type, 'nan') || '__' || coalesce(Crop_Growth_Stage, 'nan') AS Crop_Stage,
       coalesce(Soil_Type, 'nan') || '__' || coalesce(Crop_Type, 'nan') AS Soil_Crop
FROM irrigation_train
