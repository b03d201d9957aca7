WITH s AS (
  SELECT accepted_offer AS y,
         coalesce(contact_time_minutes, 0) / (coalesce(contact_time_minutes, 0) + 5) AS s1,
         CASE WHEN days_since_prior_contact < 999 THEN 0.6 ELSE 0.1 END AS s2
  FROM campaign_history
), g AS (SELECT w, t FROM (VALUES (0.0), (0.25), (0.5), (0.75), (1.0)) a(w), (VALUES (0.3), (0.4), (0.5)) b(t)),
acc AS (
  SELECT w AS weight, t AS cutoff,
         avg(CASE WHEN (CASE WHEN w * s1 + (1 - w) * s2 >= t THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM g, s GROUP BY w, t
), r AS (SELECT *, CAST(row_number() OVER (ORDER BY accuracy DESC, weight, cutoff) AS INTEGER) AS rank FROM acc)
SELECT rank, CAST(weight AS DOUBLE) AS weight, CAST(cutoff AS DOUBLE) AS cutoff, accuracy,
       CASE WHEN rank = 1 THEN nullif(concat_ws(', ',
              CASE WHEN weight = 0.0 THEN 'weight=min' WHEN weight = 1.0 THEN 'weight=max' END,
              CASE WHEN cutoff = 0.3 THEN 'cutoff=min' WHEN cutoff = 0.5 THEN 'cutoff=max' END), '') END AS on_edge
FROM r WHERE rank <= 5
