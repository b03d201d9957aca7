WITH v AS (
  SELECT s.space_id, time_bucket(INTERVAL 30 MINUTES, s.sampled_at) AS t, avg(s.occupancy) / any_value(sp.capacity) AS u
  FROM (SELECT DISTINCT ON (sample_id) * FROM occupancy_samples) s JOIN spaces sp ON s.space_id = sp.space_id
  WHERE s.occupancy >= 0 AND sp.capacity <> 0 GROUP BY ALL
), w AS (SELECT *, date_trunc('week', t)::DATE AS week_start, dayofweek(t) AS d, hour(t) AS h FROM v),
f AS (
  SELECT w.*, coalesce(
    (SELECT avg(p.u) FROM w p WHERE p.space_id = w.space_id AND p.d = w.d AND p.h = w.h AND p.week_start < w.week_start),
    (SELECT avg(p.u) FROM w p WHERE p.space_id = w.space_id AND p.week_start < w.week_start),
    (SELECT avg(p.u) FROM w p WHERE p.week_start < w.week_start)) AS f FROM w
)
SELECT week_start, count(*) AS n, count(f) AS n_forecast, sqrt(avg((u - f) ** 2)) AS rmse, avg(abs(u - f)) AS mae,
       CASE WHEN max(u) - min(u) > 1e-9 THEN 1 - sum((u - f) ** 2) / (var_pop(u) * count(*)) END AS r2
FROM f GROUP BY week_start
