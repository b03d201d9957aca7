WITH o AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY age, workclass, fnlwgt, education, educational_num, marital_status, occupation, relationship, race, gender, capital_gain, capital_loss, hours_per_week, native_country, income) AS INTEGER) AS occurrence FROM census_income
), k AS (
  SELECT *, coalesce(CAST(age AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(workclass AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(fnlwgt AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(education AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(educational_num AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(marital_status AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(occupation AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(relationship AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(race AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(gender AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(capital_gain AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(capital_loss AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(hours_per_week AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(native_country AS VARCHAR), chr(0)) || chr(1) || coalesce(CAST(income AS VARCHAR), chr(0)) || chr(1) || CAST(occurrence AS VARCHAR) AS _k, regexp_replace(trim(income, ' ' || chr(9)), '\.$', '') AS _cls FROM o
), h AS (
  SELECT *, ('0x' || substr(md5('42:' || _k), 1, 8))::BIGINT AS _h FROM k
), r AS (
  SELECT *, row_number() OVER (PARTITION BY _cls ORDER BY _h, _k) AS _rank, count(*) OVER (PARTITION BY _cls) AS _n FROM h
)
SELECT age, workclass, fnlwgt, education, educational_num, marital_status, occupation, relationship, race, gender, capital_gain, capital_loss, hours_per_week, native_country, income, occurrence,
       CASE WHEN _rank <= round_even(0.2 * _n, 0) THEN 'test'
            WHEN _rank <= round_even(0.2 * _n, 0) + round_even(0.12 * _n, 0) THEN 'valid' ELSE 'train' END AS split
FROM r
