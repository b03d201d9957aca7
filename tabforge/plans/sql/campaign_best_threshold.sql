WITH s AS (
  SELECT accepted_offer AS y,
         coalesce(contact_time_minutes, 0) / (coalesce(contact_time_minutes, 0) + 5) AS s
  FROM campaign_history
), t AS (SELECT k / 200 AS threshold FROM range(10, 191) r(k)),
c AS (
  SELECT threshold,
         count(*) FILTER (WHERE y = 1 AND s >= threshold) AS tp,
         count(*) FILTER (WHERE y = 0 AND s >= threshold) AS fp,
         count(*) FILTER (WHERE y = 0 AND s < threshold) AS tn,
         count(*) FILTER (WHERE y = 1 AND s < threshold) AS fn
  FROM t, s GROUP BY threshold
), m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r
  FROM c
), full_m AS (
  SELECT threshold, p AS precision, r AS recall,
         CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1,
         ((CASE WHEN tp + fn > 0 THEN r ELSE 0 END) + (CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END))
           / ((CASE WHEN tp + fn > 0 THEN 1 ELSE 0 END) + (CASE WHEN tn + fp > 0 THEN 1 ELSE 0 END)) AS balanced_accuracy
  FROM m
)
SELECT * FROM (
  SELECT 'best' AS choice, threshold, f1, balanced_accuracy, precision, recall
  FROM full_m ORDER BY f1 DESC, balanced_accuracy DESC, threshold ASC LIMIT 1)
UNION ALL
SELECT 'default', threshold, f1, balanced_accuracy, precision, recall FROM full_m WHERE threshold = 0.5
