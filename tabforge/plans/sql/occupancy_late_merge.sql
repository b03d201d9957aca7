WITH s AS (SELECT DISTINCT ON (sample_id) * FROM occupancy_samples ORDER BY sample_id, received_at),
early AS (SELECT DISTINCT ON (sample_id) * FROM occupancy_samples WHERE received_at < TIMESTAMP '2026-01-01 00:00:00'),
v_before AS (
  SELECT e.space_id, time_bucket(INTERVAL 30 MINUTES, e.sampled_at) AS interval_start, e.occupancy
  FROM early e JOIN spaces sp ON e.space_id = sp.space_id WHERE e.occupancy IS NOT NULL AND e.occupancy >= 0
), v_after AS (
  SELECT a.space_id, time_bucket(INTERVAL 30 MINUTES, a.sampled_at) AS interval_start, a.occupancy
  FROM s a JOIN spaces sp ON a.space_id = sp.space_id WHERE a.occupancy IS NOT NULL AND a.occupancy >= 0
), b AS (SELECT space_id, interval_start, count(*) AS n, avg(occupancy) AS mean, max(occupancy) AS peak FROM v_before GROUP BY ALL),
a AS (SELECT space_id, interval_start, count(*) AS n, avg(occupancy) AS mean, max(occupancy) AS peak FROM v_after GROUP BY ALL)
SELECT a.space_id, a.interval_start, coalesce(b.n, 0) AS n_before, a.n AS n_after, b.mean AS mean_before, a.mean AS mean_after,
       b.n IS NULL AS is_new
FROM a LEFT JOIN b USING (space_id, interval_start)
WHERE b.n IS NULL OR a.n <> b.n OR abs(a.mean - b.mean) > 1e-9 OR a.peak <> b.peak
