SELECT id, voted, CASE WHEN voted >= 0.5 THEN 1 WHEN voted < 0.5 THEN 0 END AS label FROM (
  SELECT id,
         (1.0 * (coalesce(contact_time_minutes, 0) / (coalesce(contact_time_minutes, 0) + 5))
          + 1.0 * (CASE WHEN days_since_prior_contact < 999 THEN 0.6 ELSE 0.1 END)
          + 2.0 * (1 / (1 + exp(economic_activity_change)))) / 4.0 AS voted
  FROM campaign_history)
