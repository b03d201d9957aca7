WITH l AS (
  UNPIVOT (SELECT accepted_offer, CAST(customer_age AS DOUBLE) AS customer_age, contact_time_minutes,
                  CAST(contact_attempt_count AS DOUBLE) AS contact_attempt_count,
                  CAST(days_since_prior_contact AS DOUBLE) AS days_since_prior_contact,
                  CAST(prior_contact_count AS DOUBLE) AS prior_contact_count, economic_activity_change, consumer_price_index,
                  consumer_confidence_index, reference_interest_rate, employment_level_index,
                  CAST(is_repeat_customer AS DOUBLE) AS is_repeat_customer, CAST(recent_contact_flag AS DOUBLE) AS recent_contact_flag
           FROM campaign_history)
  ON COLUMNS(* EXCLUDE (accepted_offer)) INTO NAME column_name VALUE v
), c AS (
  SELECT column_name,
         CASE WHEN var_pop(v) FILTER (WHERE accepted_offer IS NOT NULL) > 0
               AND var_pop(accepted_offer) FILTER (WHERE v IS NOT NULL) > 0
              THEN covar_pop(v, accepted_offer) / sqrt(var_pop(v) FILTER (WHERE accepted_offer IS NOT NULL)
                                                        * var_pop(accepted_offer) FILTER (WHERE v IS NOT NULL)) END AS corr
  FROM l GROUP BY column_name
)
SELECT column_name, corr, CAST(row_number() OVER (ORDER BY abs(corr) DESC NULLS LAST, column_name) AS INTEGER) AS abs_rank FROM c
