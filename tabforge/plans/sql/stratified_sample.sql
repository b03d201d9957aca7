WITH tot AS (SELECT count(*) AS n FROM irrigation_train),
h AS (
  SELECT id, Irrigation_Need, CAST(id AS VARCHAR) AS _k, ('0x' || substr(md5('42:' || CAST(id AS VARCHAR)), 1, 8))::BIGINT AS _h
  FROM irrigation_train
), r AS (
  SELECT id, Irrigation_Need, row_number() OVER (PARTITION BY Irrigation_Need ORDER BY _h, _k) AS _rank,
         count(*) OVER (PARTITION BY Irrigation_Need) AS _nc FROM h
)
SELECT id, Irrigation_Need FROM r, tot
WHERE 50000 >= tot.n OR _rank <= least(_nc, greatest(1, round_even(_nc * 50000 / tot.n, 0)))
