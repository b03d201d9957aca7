WITH s AS (
  SELECT accepted_offer AS y,
         coalesce(contact_time_minutes, 0) / (coalesce(contact_time_minutes, 0) + 5) AS s
  FROM campaign_history
), d AS (
  SELECT s, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg FROM s GROUP BY s
), tot AS (SELECT sum(pos) AS P, sum(neg) AS N FROM d)
SELECT 'Infinity'::DOUBLE AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT s, sum(neg) OVER (ORDER BY s DESC) / N, sum(pos) OVER (ORDER BY s DESC) / P FROM d, tot
