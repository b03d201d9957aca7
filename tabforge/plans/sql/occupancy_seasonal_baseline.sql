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
, cal AS (SELECT *, isodow(interval_start) AS weekday, hour(interval_start) AS hour,
                interval_start < TIMESTAMP '2025-06-01 00:00:00' AS is_train FROM clean),
slot AS (SELECT location, weekday, hour, avg(avg_utilization) AS s FROM cal WHERE is_train GROUP BY ALL),
loc AS (SELECT location, avg(avg_utilization) AS l FROM cal WHERE is_train GROUP BY ALL),
g0 AS (SELECT avg(avg_utilization) AS g FROM cal WHERE is_train)
SELECT c.location, c.interval_start, c.avg_utilization AS actual, coalesce(slot.s, loc.l, g0.g) AS predicted,
       CASE WHEN slot.s IS NOT NULL THEN 'slot' WHEN loc.l IS NOT NULL THEN 'location' ELSE 'global' END AS level
FROM cal c LEFT JOIN slot USING (location, weekday, hour) LEFT JOIN loc USING (location), g0 WHERE NOT c.is_train
