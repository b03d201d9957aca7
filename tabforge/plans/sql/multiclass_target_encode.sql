WITH tr AS (SELECT id, id % 5 AS fold, Irrigation_Need AS y, Crop_Type, Soil_Type FROM irrigation_train),
l AS (
  SELECT id, fold, y, 'Crop_Type' AS col, Crop_Type AS level FROM tr
  UNION ALL SELECT id, fold, y, 'Soil_Type', Soil_Type FROM tr
), k AS (SELECT unnest(['High', 'Low', 'Medium']) AS cls),
per AS (SELECT col, level, fold, count(*) AS n, count(*) FILTER (WHERE y = 'High') AS h, count(*) FILTER (WHERE y = 'Low') AS lo,
               count(*) FILTER (WHERE y = 'Medium') AS m FROM l WHERE level IS NOT NULL GROUP BY ALL),
lvl AS (SELECT col, level, sum(n) AS n, sum(h) AS h, sum(lo) AS lo, sum(m) AS m FROM per GROUP BY ALL),
f AS (SELECT fold, count(*) AS n, count(*) FILTER (WHERE y = 'High') AS h, count(*) FILTER (WHERE y = 'Low') AS lo,
             count(*) FILTER (WHERE y = 'Medium') AS m FROM tr GROUP BY fold),
tot AS (SELECT count(*) AS n, count(*) FILTER (WHERE y = 'High') AS h, count(*) FILTER (WHERE y = 'Low') AS lo,
               count(*) FILTER (WHERE y = 'Medium') AS m FROM tr),
oof AS (
  SELECT l.id, l.col, k.cls,
         CASE WHEN coalesce(lvl.n, 0) - coalesce(per.n, 0) > 0
              THEN (CASE k.cls WHEN 'High' THEN lvl.h - per.h WHEN 'Low' THEN lvl.lo - per.lo ELSE lvl.m - per.m END) / (lvl.n - per.n)
              ELSE (CASE k.cls WHEN 'High' THEN tot.h - f.h WHEN 'Low' THEN tot.lo - f.lo ELSE tot.m - f.m END) / (tot.n - f.n) END AS value
  FROM l CROSS JOIN k
  LEFT JOIN per ON per.col = l.col AND per.level = l.level AND per.fold = l.fold
  LEFT JOIN lvl ON lvl.col = l.col AND lvl.level = l.level
  JOIN f ON f.fold = l.fold, tot
), te AS (
  SELECT t.id, c.col, k.cls,
         coalesce((CASE k.cls WHEN 'High' THEN lvl.h WHEN 'Low' THEN lvl.lo ELSE lvl.m END) / lvl.n,
                  (CASE k.cls WHEN 'High' THEN tot.h WHEN 'Low' THEN tot.lo ELSE tot.m END) / tot.n) AS value
  FROM irrigation_test t
  CROSS JOIN (VALUES ('Crop_Type'), ('Soil_Type')) c(col) CROSS JOIN k
  LEFT JOIN lvl ON lvl.col = c.col AND lvl.level = CASE c.col WHEN 'Crop_Type' THEN t.Crop_Type ELSE t.Soil_Type END, tot
)
SELECT id, col || '__target_' || cls || '_te' AS encoded_column, value FROM oof
UNION ALL SELECT id, col || '__target_' || cls || '_te', value FROM te
