WITH r AS (SELECT contact_time_minutes AS x, accepted_offer FROM campaign_history WHERE contact_time_minutes IS NOT NULL),
mm AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 40 AS w FROM r),
b AS (SELECT accepted_offer, CASE WHEN w > 0 THEN least(CAST(floor((x - lo) / w) AS INTEGER), 39) ELSE 0 END AS bin FROM r, mm),
cls AS (SELECT accepted_offer, count(*) AS cn FROM r GROUP BY accepted_offer),
grid AS (SELECT accepted_offer, cn, CAST(unnest(range(0, 40)) AS INTEGER) AS bin FROM cls)
SELECT g.accepted_offer, g.bin, lo + g.bin * w AS bin_lo, lo + (g.bin + 1) * w AS bin_hi, count(b.bin) AS count,
       CASE WHEN w > 0 THEN count(b.bin) / (any_value(g.cn) * w) END AS density
FROM grid g LEFT JOIN b ON g.accepted_offer = b.accepted_offer AND g.bin = b.bin, mm
GROUP BY g.accepted_offer, g.bin, lo, w
