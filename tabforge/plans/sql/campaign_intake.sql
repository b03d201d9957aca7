SELECT id, reason IS NULL AS valid, reason,
       CAST(coalesce((occupation_type = 'unknown')::INT, 0) + coalesce((relationship_status = 'unknown')::INT, 0) + coalesce((education_background = 'unknown')::INT, 0)
            + coalesce((has_credit_issue = 'unknown')::INT, 0) + coalesce((mortgage_status = 'unknown')::INT, 0) + coalesce((personal_loan_status = 'unknown')::INT, 0) AS INTEGER) AS n_unknown,
       coalesce(days_since_prior_contact = 999, false) AS prior_missing
FROM (
  SELECT *, CASE
    WHEN id IS NULL THEN 'null_id'
    WHEN customer_age IS NOT NULL AND (customer_age < 17 OR customer_age > 100) THEN 'age_out_of_range'
    WHEN NOT coalesce(accepted_offer IN (0, 1), false) OR NOT coalesce(is_repeat_customer IN (0, 1), false)
         OR NOT coalesce(recent_contact_flag IN (0, 1), false) THEN 'bad_flag'
    WHEN coalesce(contact_attempt_count < 0, false) OR coalesce(prior_contact_count < 0, false) THEN 'negative_count'
    WHEN NOT coalesce(last_contact_month IN ('jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'), false) THEN 'bad_month'
    WHEN NOT coalesce(day_of_week IN ('mon','tue','wed','thu','fri'), false) THEN 'bad_day'
  END AS reason
  FROM campaign_history
)
