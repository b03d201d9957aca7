WITH prior AS (SELECT avg(accepted_offer) AS p FROM campaign_history),
occ AS (SELECT occupation_type AS level, count(*) AS n, avg(accepted_offer) AS m FROM campaign_history
        WHERE occupation_type IS NOT NULL GROUP BY 1),
edu AS (SELECT education_background AS level, count(*) AS n, avg(accepted_offer) AS m FROM campaign_history
        WHERE education_background IS NOT NULL GROUP BY 1),
occ_e AS (SELECT level, (1 / (1 + exp(-(n - 20) / 10))) * m + (1 - 1 / (1 + exp(-(n - 20) / 10))) * p AS e FROM occ, prior),
edu_e AS (SELECT level, (1 / (1 + exp(-(n - 20) / 10))) * m + (1 - 1 / (1 + exp(-(n - 20) / 10))) * p AS e FROM edu, prior)
SELECT t.id, coalesce(o.e, prior.p) AS occupation_type_te, coalesce(d.e, prior.p) AS education_background_te
FROM campaign_targets t LEFT JOIN occ_e o ON t.occupation_type = o.level
     LEFT JOIN edu_e d ON t.education_background = d.level, prior
