WITH t AS (
  SELECT Irrigation_Need AS y, least(1.0, greatest(0.0, (45 - coalesce(Soil_Moisture, 30)) / 45)) AS t
  FROM irrigation_train WHERE Irrigation_Need IS NOT NULL
), p AS (
  SELECT y, CASE WHEN t * t >= (1 - t) * (1 - t) AND t * t >= 2 * t * (1 - t) THEN 'High'
                 WHEN (1 - t) * (1 - t) >= 2 * t * (1 - t) THEN 'Low' ELSE 'Medium' END AS pred FROM t
), c AS (SELECT k FROM (VALUES ('High'), ('Low'), ('Medium')) v(k)),
per AS (
  SELECT k AS class,
         (SELECT count(*) FROM p WHERE y = k AND pred = k) AS tp,
         (SELECT count(*) FROM p WHERE pred = k) AS npred,
         (SELECT count(*) FROM p WHERE y = k) AS support
  FROM c
), m AS (
  SELECT class, CASE WHEN npred > 0 THEN tp / npred ELSE 0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0 END AS recall, support FROM per
), f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1 FROM m)
SELECT class, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f
