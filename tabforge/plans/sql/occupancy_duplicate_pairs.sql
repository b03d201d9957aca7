WITH t AS (
  SELECT *, trim(location, ' ' || chr(9)) AS loc0,
         coalesce(try_strptime(timestamp_text, '%Y-%m-%d %H:%M:%S'), try_strptime(timestamp_text, '%m/%d/%Y %H:%M')) AS ts
  FROM occupancy_exports
), sp AS (SELECT lower(loc0) AS k, loc0, count(*) AS n FROM t GROUP BY ALL),
canon AS (SELECT k, loc0 AS canon FROM (SELECT *, row_number() OVER (PARTITION BY k ORDER BY n DESC, loc0 COLLATE "C") AS r FROM sp) WHERE r = 1),
norm AS (SELECT t.*, canon.canon AS loc FROM t JOIN canon ON lower(t.loc0) = canon.k WHERE ts IS NOT NULL)
SELECT loc AS location, ts AS interval_start, count(*) AS copies, count(DISTINCT export_file) AS n_files,
       count(DISTINCT {'a': average_occupancy, 'p': peak_occupancy}) > 1 AS conflicting
FROM norm GROUP BY loc, ts HAVING count(*) >= 2
