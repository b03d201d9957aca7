WITH s AS (
  SELECT accepted_offer AS y,
         coalesce(contact_time_minutes, 0) / (coalesce(contact_time_minutes, 0) + 5) AS s
  FROM campaign_history
), c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE y = 1 AND s >= 0.5) AS tp,
         count(*) FILTER (WHERE y = 0 AND s >= 0.5) AS fp,
         count(*) FILTER (WHERE y = 0 AND s < 0.5) AS tn,
         count(*) FILTER (WHERE y = 1 AND s < 0.5) AS fn
  FROM s
), m AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p,
            CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r
  FROM c
)
SELECT 0.5::DOUBLE AS threshold, n, (tp + tn) / n AS accuracy, p AS precision, r AS recall,
       CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1,
       ((CASE WHEN tp + fn > 0 THEN r ELSE 0 END) + (CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END))
         / ((CASE WHEN tp + fn > 0 THEN 1 ELSE 0 END) + (CASE WHEN tn + fp > 0 THEN 1 ELSE 0 END)) AS balanced_accuracy
FROM m
