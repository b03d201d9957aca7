WITH l AS (
  UNPIVOT (SELECT Irrigation_Need, Soil_pH, Soil_Moisture, Organic_Carbon, Electrical_Conductivity, Temperature_C, Humidity,
                  Rainfall_mm, Sunlight_Hours, Wind_Speed_kmh, Field_Area_hectare, Previous_Irrigation_mm
           FROM irrigation_train WHERE Irrigation_Need IS NOT NULL)
  ON COLUMNS(* EXCLUDE (Irrigation_Need)) INTO NAME column_name VALUE v
), q AS (
  SELECT column_name, Irrigation_Need, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3 FROM l GROUP BY ALL
)
SELECT q.column_name, q.Irrigation_Need, q1, median, q3,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_lo,
       max(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM q JOIN l USING (column_name, Irrigation_Need)
GROUP BY q.column_name, q.Irrigation_Need, q1, median, q3
