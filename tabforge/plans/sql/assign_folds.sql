WITH h AS (
  SELECT id, Irrigation_Need AS cls, CAST(id AS VARCHAR) AS _k,
         ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT AS _h
  FROM irrigation_train
)
SELECT id, CAST((row_number() OVER (PARTITION BY cls ORDER BY _h, _k) - 1) % 5 AS INTEGER) AS fold FROM h
