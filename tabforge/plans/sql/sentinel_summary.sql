WITH n AS (SELECT count(*) AS n FROM campaign_history),
l AS (
  UNPIVOT (SELECT occupation_type, relationship_status, education_background, has_credit_issue, mortgage_status,
                  personal_loan_status, last_contact_month, day_of_week, prior_outcome_status FROM campaign_history)
  ON COLUMNS(*) INTO NAME column_name VALUE v
), names AS (SELECT unnest(['occupation_type', 'relationship_status', 'education_background', 'has_credit_issue',
                            'mortgage_status', 'personal_loan_status', 'last_contact_month', 'day_of_week',
                            'prior_outcome_status']) AS column_name)
SELECT names.column_name, count(l.v) AS n_token, count(l.v) / any_value(n.n) AS share
FROM names LEFT JOIN l ON l.column_name = names.column_name AND l.v = 'unknown', n
GROUP BY names.column_name
