WITH s AS (
  SELECT accepted_offer AS y, id % 5 = 0 AS valid,
         coalesce(contact_time_minutes, 0) / (coalesce(contact_time_minutes, 0) + 5) AS s1,
         CASE WHEN days_since_prior_contact < 999 THEN 0.6 ELSE 0.1 END AS s2
  FROM campaign_history
), w AS (SELECT k / 100 AS weight FROM range(0, 101) r(k)),
acc AS (
  SELECT weight,
         avg(CASE WHEN (CASE WHEN weight * s1 + (1 - weight) * s2 >= 0.5 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END)
           FILTER (WHERE NOT valid) AS train_accuracy,
         avg(CASE WHEN (CASE WHEN weight * s1 + (1 - weight) * s2 >= 0.5 THEN 1 ELSE 0 END) = y THEN 1.0 ELSE 0.0 END)
           FILTER (WHERE valid) AS valid_accuracy
  FROM w, s GROUP BY weight
)
SELECT weight, train_accuracy, valid_accuracy,
       row_number() OVER (ORDER BY train_accuracy DESC, weight ASC) = 1 AS chosen
FROM acc
