WITH h AS (
  SELECT id, CAST(id AS VARCHAR) AS _k, ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT AS _h
  FROM campaign_history
), r AS (SELECT id, row_number() OVER (ORDER BY _h, _k) AS _rank, count(*) OVER () AS _n FROM h)
SELECT id, CASE WHEN _rank <= round_even(0.2 * _n, 0) THEN 'test' ELSE 'train' END AS split FROM r
