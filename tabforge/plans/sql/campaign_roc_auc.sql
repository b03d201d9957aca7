WITH s AS (
  SELECT accepted_offer AS y,
         coalesce(contact_time_minutes, 0) / (coalesce(contact_time_minutes, 0) + 5) AS s
  FROM campaign_history
), r AS (
  SELECT y, rank() OVER (ORDER BY s) + (count(*) OVER (PARTITION BY s) - 1) / 2.0 AS rk FROM s
), t AS (
  SELECT count(*) FILTER (WHERE y = 1) AS n_pos, count(*) FILTER (WHERE y = 0) AS n_neg,
         sum(rk) FILTER (WHERE y = 1) AS rank_sum
  FROM r
)
SELECT n_pos, n_neg,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN (rank_sum - n_pos * (n_pos + 1) / 2.0) / (n_pos * n_neg) END AS auc
FROM t
