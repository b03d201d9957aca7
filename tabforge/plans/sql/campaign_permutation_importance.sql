WITH base AS (
  SELECT id, accepted_offer AS y, contact_time_minutes AS m, prior_outcome_status AS o, economic_activity_change AS e,
         row_number() OVER (ORDER BY id) AS pos
  FROM campaign_history
), reps AS (SELECT r FROM range(0, 5) t(r)),
sh AS (
  SELECT r, row_number() OVER (PARTITION BY r ORDER BY md5(CAST(r AS VARCHAR) || ':' || CAST(id AS VARCHAR))) AS pos,
         contact_time_minutes AS m, prior_outcome_status AS o, economic_activity_change AS e
  FROM campaign_history, reps
), j AS (
  SELECT sh.r, b.y, b.m, b.o, b.e, sh.m AS sm, sh.o AS so, sh.e AS se FROM base b JOIN sh ON b.pos = sh.pos
), p AS (
  SELECT r, y,
         coalesce(0.3 * coalesce(m, 0) + 1.5 * (CASE WHEN o = 'success' THEN 1.0 ELSE 0.0 END) - 0.5 * coalesce(e, 0) - 3 >= 0, false)::INT AS p0,
         coalesce(0.3 * coalesce(sm, 0) + 1.5 * (CASE WHEN o = 'success' THEN 1.0 ELSE 0.0 END) - 0.5 * coalesce(e, 0) - 3 >= 0, false)::INT AS p_m,
         coalesce(0.3 * coalesce(m, 0) + 1.5 * (CASE WHEN so = 'success' THEN 1.0 ELSE 0.0 END) - 0.5 * coalesce(e, 0) - 3 >= 0, false)::INT AS p_o,
         coalesce(0.3 * coalesce(m, 0) + 1.5 * (CASE WHEN o = 'success' THEN 1.0 ELSE 0.0 END) - 0.5 * coalesce(se, 0) - 3 >= 0, false)::INT AS p_e
  FROM j
), a AS (
  SELECT r, avg((p0 = y)::INT) AS base, avg((p_m = y)::INT) AS am, avg((p_o = y)::INT) AS ao, avg((p_e = y)::INT) AS ae FROM p GROUP BY r
), l AS (
  SELECT 'contact_time_minutes' AS feature, base - am AS d FROM a
  UNION ALL SELECT 'prior_outcome_status', base - ao FROM a
  UNION ALL SELECT 'economic_activity_change', base - ae FROM a
  UNION ALL SELECT 'customer_age', 0.0 FROM a
), s AS (SELECT feature, avg(d) AS importance_mean, stddev_pop(d) AS importance_std FROM l GROUP BY feature)
SELECT feature, importance_mean, importance_std,
       CAST(row_number() OVER (ORDER BY importance_mean DESC, feature) AS INTEGER) AS rank FROM s
