WITH s AS (
  SELECT accepted_offer AS y,
         coalesce(contact_time_minutes, 0) / (coalesce(contact_time_minutes, 0) + 5) AS s1,
         CASE WHEN days_since_prior_contact < 999 THEN 0.6 ELSE 0.1 END AS s2,
         1 / (1 + exp(economic_activity_change)) AS s3
  FROM campaign_history
), l AS (
  SELECT 'minutes' AS model, y, s1 AS s FROM s UNION ALL SELECT 'prior', y, s2 FROM s
  UNION ALL SELECT 'economy', y, s3 FROM s UNION ALL SELECT 'vote', y, (s1 + s2 + 2 * s3) / 4 FROM s
), r AS (
  SELECT model, y, s, rank() OVER (PARTITION BY model ORDER BY s) + (count(*) OVER (PARTITION BY model, s) - 1) / 2.0 AS rk
  FROM l WHERE s IS NOT NULL
), a AS (
  SELECT model, (sum(rk) FILTER (WHERE y = 1) - count(*) FILTER (WHERE y = 1) * (count(*) FILTER (WHERE y = 1) + 1) / 2.0)
                / (count(*) FILTER (WHERE y = 1) * count(*) FILTER (WHERE y = 0)) AS auc
  FROM r GROUP BY model
), acc AS (SELECT model, avg(CASE WHEN (CASE WHEN s >= 0.5 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END) AS accuracy FROM l WHERE s IS NOT NULL GROUP BY model),
b AS (SELECT a.model, auc, accuracy, CAST(row_number() OVER (ORDER BY auc DESC, accuracy DESC, a.model) AS INTEGER) AS rank
      FROM a JOIN acc USING (model))
SELECT model, auc, accuracy, rank, max(auc) OVER () - auc AS gap_to_best,
       auc - max(CASE WHEN model = 'prior' THEN auc END) OVER () AS gain_over_baseline, rank = 1 AS is_winner
FROM b
