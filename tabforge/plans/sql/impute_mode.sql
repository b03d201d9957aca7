WITH l AS (
  UNPIVOT (SELECT occupation_type, relationship_status, education_background, has_credit_issue, mortgage_status,
                  personal_loan_status FROM campaign_history)
  ON COLUMNS(*) INTO NAME column_name VALUE v
), c AS (SELECT column_name, v, count(*) AS n FROM l WHERE v <> 'unknown' GROUP BY ALL),
m AS (SELECT column_name, v AS mode FROM (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, v COLLATE "C") AS r FROM c) WHERE r = 1),
mm AS (SELECT any_value(mode) FILTER (WHERE column_name = 'occupation_type') AS occupation_type, any_value(mode) FILTER (WHERE column_name = 'relationship_status') AS relationship_status, any_value(mode) FILTER (WHERE column_name = 'education_background') AS education_background, any_value(mode) FILTER (WHERE column_name = 'has_credit_issue') AS has_credit_issue, any_value(mode) FILTER (WHERE column_name = 'mortgage_status') AS mortgage_status, any_value(mode) FILTER (WHERE column_name = 'personal_loan_status') AS personal_loan_status FROM m)
SELECT t.id,
       CASE WHEN t.occupation_type IS NULL OR t.occupation_type = 'unknown' THEN mm.occupation_type ELSE t.occupation_type END AS occupation_type,
       CASE WHEN t.relationship_status IS NULL OR t.relationship_status = 'unknown' THEN mm.relationship_status ELSE t.relationship_status END AS relationship_status,
       CASE WHEN t.education_background IS NULL OR t.education_background = 'unknown' THEN mm.education_background ELSE t.education_background END AS education_background,
       CASE WHEN t.has_credit_issue IS NULL OR t.has_credit_issue = 'unknown' THEN mm.has_credit_issue ELSE t.has_credit_issue END AS has_credit_issue,
       CASE WHEN t.mortgage_status IS NULL OR t.mortgage_status = 'unknown' THEN mm.mortgage_status ELSE t.mortgage_status END AS mortgage_status,
       CASE WHEN t.personal_loan_status IS NULL OR t.personal_loan_status = 'unknown' THEN mm.personal_loan_status ELSE t.personal_loan_status END AS personal_loan_status
FROM campaign_targets t, mm
