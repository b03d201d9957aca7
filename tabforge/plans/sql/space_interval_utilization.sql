WITH s AS (SELECT DISTINCT ON (sample_id) * FROM occupancy_samples),
v AS (
  SELECT s.space_id, time_bucket(INTERVAL 30 MINUTES, s.sampled_at) AS interval_start, s.occupancy, sp.capacity
  FROM s JOIN spaces sp ON s.space_id = sp.space_id WHERE s.occupancy IS NOT NULL AND s.occupancy >= 0
), a AS (
  SELECT space_id, interval_start, avg(occupancy) / any_value(capacity) AS mean_utilization,
         max(occupancy) / any_value(capacity) AS peak_utilization FROM v GROUP BY space_id, interval_start
)
SELECT space_id, interval_start, mean_utilization, peak_utilization, mean_utilization > 1 AS over_capacity,
       peak_utilization > 1 AS peak_over, least(mean_utilization, 1.0) AS mean_capped, least(peak_utilization, 1.0) AS peak_capped
FROM a
