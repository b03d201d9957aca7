WITH x AS (
  SELECT id, coalesce(contact_time_minutes, 0) AS x1,
         CASE WHEN prior_outcome_status = 'success' THEN 1.0 ELSE 0.0 END AS x2,
         coalesce(economic_activity_change, 0) AS x3
  FROM campaign_history
), m AS (SELECT avg(x1) AS m1, avg(x2) AS m2, avg(x3) AS m3 FROM x),
z AS (SELECT x.*, 0.3 * x1 + 1.5 * x2 - 0.5 * x3 - 3 AS score FROM x)
SELECT id, 'contact_time_minutes' AS feature, 0.3 * (x1 - m1) AS contribution, score FROM z, m
UNION ALL SELECT id, 'prior_outcome_status', 1.5 * (x2 - m2), score FROM z, m
UNION ALL SELECT id, 'economic_activity_change', -0.5 * (x3 - m3), score FROM z, m
UNION ALL SELECT id, 'base', -3 + 0.3 * m1 + 1.5 * m2 - 0.5 * m3, score FROM z, m
