WITH l AS (
  UNPIVOT (SELECT occupation_type, relationship_status, education_background, prior_outcome_status FROM campaign_history)
  ON COLUMNS(*) INTO NAME column_name VALUE level
), vocab AS (SELECT DISTINCT column_name, level FROM l),
t AS (
  SELECT id, 'occupation_type' AS column_name, occupation_type AS v FROM campaign_targets
  UNION ALL SELECT id, 'relationship_status' AS column_name, relationship_status AS v FROM campaign_targets
  UNION ALL SELECT id, 'education_background' AS column_name, education_background AS v FROM campaign_targets
  UNION ALL SELECT id, 'prior_outcome_status' AS column_name, prior_outcome_status AS v FROM campaign_targets
)
SELECT t.id, vocab.column_name || '_' || vocab.level AS indicator, CASE WHEN t.v = vocab.level THEN 1 ELSE 0 END AS value
FROM t JOIN vocab ON t.column_name = vocab.column_name
