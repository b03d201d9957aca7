WITH h AS (SELECT id, occupation_type AS level, id % 5 AS fold, accepted_offer AS y FROM campaign_history),
enc AS (
  SELECT a.id,
         (SELECT avg(b.y) FROM h b WHERE b.level = a.level AND b.fold <> a.fold) AS lvl_mean,
         (SELECT avg(b.y) FROM h b WHERE b.fold <> a.fold) AS fb
  FROM h a
),
full_lvl AS (SELECT level, avg(y) AS m FROM h WHERE level IS NOT NULL GROUP BY level),
prior AS (SELECT avg(y) AS p FROM h)
SELECT id, 'history' AS source, coalesce(lvl_mean, fb) AS occupation_type_oof FROM enc
UNION ALL
SELECT t.id, 'targets', coalesce(f.m, prior.p) FROM campaign_targets t LEFT JOIN full_lvl f ON t.occupation_type = f.level, prior
