WITH d AS (UNPIVOT (SELECT count(DISTINCT COLUMNS(* EXCLUDE (id, accepted_offer))) FROM campaign_history)
           ON COLUMNS(*) INTO NAME column_name VALUE n_distinct),
n AS (UNPIVOT (SELECT count(*) - count(COLUMNS(* EXCLUDE (id, accepted_offer))) FROM campaign_history)
      ON COLUMNS(*) INTO NAME column_name VALUE n_null)
SELECT d.column_name, d.n_distinct, n.n_null, d.n_distinct <= 1 AS is_constant FROM d JOIN n USING (column_name)
