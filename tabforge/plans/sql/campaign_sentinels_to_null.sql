SELECT id,
       CASE WHEN days_since_prior_contact = 999 THEN NULL ELSE days_since_prior_contact END AS days_since_prior_contact,
       CASE WHEN days_since_prior_contact = 999 THEN 1 ELSE 0 END AS no_prior_contact,
       CASE WHEN isnan(contact_time_minutes) OR isinf(contact_time_minutes) THEN NULL ELSE contact_time_minutes END AS contact_time_minutes,
       nullif(occupation_type, 'unknown') AS occupation_type,
       nullif(relationship_status, 'unknown') AS relationship_status,
       nullif(education_background, 'unknown') AS education_background,
       nullif(has_credit_issue, 'unknown') AS has_credit_issue,
       nullif(mortgage_status, 'unknown') AS mortgage_status,
       nullif(personal_loan_status, 'unknown') AS personal_loan_status
FROM campaign_history
