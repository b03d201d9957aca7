WITH c AS (SELECT accepted_offer, count(*) AS n_c FROM campaign_history GROUP BY accepted_offer),
t AS (SELECT sum(n_c) AS N, count(*) AS K,
             sum(n_c) FILTER (WHERE accepted_offer = 0) AS n0, sum(n_c) FILTER (WHERE accepted_offer = 1) AS n1 FROM c)
SELECT h.id, h.accepted_offer, t.N / (t.K * c.n_c) AS balanced_weight,
       CASE WHEN h.accepted_offer = 1 THEN t.n0 / t.n1 ELSE 1.0 END AS pos_weight
FROM campaign_history h JOIN c ON h.accepted_offer = c.accepted_offer, t
