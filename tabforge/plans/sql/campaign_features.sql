SELECT id,
       CASE WHEN days_since_prior_contact = 999 THEN 1 ELSE 0 END AS no_prior_contact,
       CASE WHEN days_since_prior_contact = 999 THEN NULL ELSE days_since_prior_contact END AS days_since_prior_contact_clean,
       CASE WHEN contact_time_minutes IS NULL THEN NULL ELSE ln(1 + greatest(contact_time_minutes, 0)) END AS contact_time_log1p,
       CASE WHEN contact_attempt_count IS NULL OR prior_contact_count IS NULL THEN NULL
            WHEN prior_contact_count + 1 = 0 THEN 0.0
            ELSE contact_attempt_count / (prior_contact_count + 1) END AS attempts_per_prior_contact
FROM campaign_history
