WITH t AS (
  SELECT *, trim(location, ' ' || chr(9)) AS loc0,
         coalesce(try_strptime(timestamp_text, '%Y-%m-%d %H:%M:%S'), try_strptime(timestamp_text, '%m/%d/%Y %H:%M')) AS ts
  FROM occupancy_exports
), sp AS (SELECT lower(loc0) AS k, loc0, count(*) AS n FROM t GROUP BY ALL),
canon AS (SELECT k, loc0 AS canon FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, loc0 COLLATE "C") AS r FROM sp) WHERE r = 1),
norm AS (SELECT t.*, canon.canon AS loc FROM t JOIN canon ON lower(t.loc0) = canon.k WHERE ts IS NOT NULL),
ci AS (
  SELECT loc AS location, ts AS interval_start,
         max({'f': export_file, 'a': average_occupancy, 'p': peak_occupancy, 'c': capacity, 'au': average_utilization, 'pu': peak_utilization}) AS k
  FROM norm GROUP BY loc, ts
), clean AS (
  SELECT location, interval_start, k.c AS capacity, k.a AS avg_occupancy, k.p AS peak_occupancy, k.au AS avg_utilization,
         k.pu AS peak_utilization, k.au > 1 AS over_capacity, k.f AS source_file FROM ci
)
, slots AS (SELECT location, CAST(isodow(interval_start) AS INTEGER) AS weekday, CAST(hour(interval_start) AS INTEGER) AS hour,
                 avg(avg_utilization) AS mean_utilization FROM clean GROUP BY ALL)
SELECT location, rank, weekday, hour, mean_utilization,
       CASE WHEN mean_utilization < 0.3 THEN 'low' WHEN mean_utilization > 0.6 THEN 'high' ELSE 'medium' END AS band
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY mean_utilization, weekday, hour) AS INTEGER) AS rank FROM slots)
WHERE rank <= 3
