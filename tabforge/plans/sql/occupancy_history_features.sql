WITH v AS (
  SELECT s.space_id, time_bucket(INTERVAL 30 MINUTES, s.sampled_at) AS t, avg(s.occupancy) / any_value(sp.capacity) AS u
  FROM (SELECT DISTINCT ON (sample_id) * FROM occupancy_samples) s JOIN spaces sp ON s.space_id = sp.space_id
  WHERE s.occupancy >= 0 AND sp.capacity <> 0 GROUP BY ALL
), days AS (SELECT space_id, t::DATE AS d, avg(u) AS m FROM v GROUP BY ALL),
weeks AS (SELECT v.space_id, v.t, avg(p.u) AS m, any_value(p.u) FILTER (p.t = v.t - INTERVAL 7 DAYS) AS one
  FROM v JOIN v p ON p.space_id = v.space_id AND p.t IN (v.t - INTERVAL 7 DAYS, v.t - INTERVAL 14 DAYS, v.t - INTERVAL 21 DAYS, v.t - INTERVAL 28 DAYS) GROUP BY ALL)
SELECT v.space_id, v.t AS interval_start, v.u AS mean_utilization, w.one AS week_ago, w.m AS four_week_mean, d.m AS previous_day_mean,
       p.u AS latest, epoch(v.t - p.t) / 3600 AS hours_since_latest
FROM v LEFT JOIN weeks w ON w.space_id = v.space_id AND w.t = v.t
LEFT JOIN days d ON d.space_id = v.space_id AND d.d = v.t::DATE - 1
LEFT JOIN LATERAL (SELECT max(q.t) AS t, arg_max(q.u, q.t) AS u FROM v q WHERE q.space_id = v.space_id AND q.t < v.t) p ON true
