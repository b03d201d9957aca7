WITH t AS (
  SELECT Irrigation_Need AS y, least(1.0, greatest(0.0, (45 - coalesce(Soil_Moisture, 30)) / 45)) AS t
  FROM irrigation_train WHERE Irrigation_Need IS NOT NULL
), p AS (
  SELECT y, t * t AS ph, CASE WHEN t * t >= (1 - t) * (1 - t) AND t * t >= 2 * t * (1 - t) THEN 'High'
                              WHEN (1 - t) * (1 - t) >= 2 * t * (1 - t) THEN 'Low' ELSE 'Medium' END AS base FROM t
), c AS (SELECT k / 20 AS threshold FROM range(1, 11) r(k)),
pr AS (SELECT threshold, y, CASE WHEN ph >= threshold THEN 'High' ELSE base END AS pred FROM c, p),
m AS (
  SELECT threshold,
         count(*) FILTER (WHERE y = 'High' AND pred = 'High') AS tp, count(*) FILTER (WHERE pred = 'High') AS np,
         count(*) FILTER (WHERE y = 'High') AS sh, count(*) AS n,
         count(*) FILTER (WHERE y = 'Low' AND pred = 'Low') AS tl, count(*) FILTER (WHERE y = 'Low') AS sl,
         count(*) FILTER (WHERE y = 'Medium' AND pred = 'Medium') AS tm, count(*) FILTER (WHERE y = 'Medium') AS sm
  FROM pr GROUP BY threshold
), r AS (
  SELECT *, CASE WHEN sh > 0 THEN tp / sh ELSE 0 END AS rec, CASE WHEN np > 0 THEN tp / np ELSE 0 END AS prec FROM m
)
SELECT threshold, rec AS high_recall, prec AS high_precision,
       CASE WHEN rec + prec > 0 THEN 2 * rec * prec / (rec + prec) ELSE 0 END AS high_f1, np / n AS predicted_high_share,
       ((CASE WHEN sh > 0 THEN tp / sh ELSE 0 END) + (CASE WHEN sl > 0 THEN tl / sl ELSE 0 END) + (CASE WHEN sm > 0 THEN tm / sm ELSE 0 END))
         / ((sh > 0)::INT + (sl > 0)::INT + (sm > 0)::INT) AS balanced_accuracy
FROM r
