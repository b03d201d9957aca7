WITH t AS (SELECT age, fnlwgt, educational_num, capital_gain, capital_loss, hours_per_week, CASE WHEN trim(workclass, ' ' || chr(9)) IN ('?', '') THEN NULL ELSE trim(workclass, ' ' || chr(9)) END AS workclass, CASE WHEN trim(education, ' ' || chr(9)) IN ('?', '') THEN NULL ELSE trim(education, ' ' || chr(9)) END AS education, CASE WHEN trim(marital_status, ' ' || chr(9)) IN ('?', '') THEN NULL ELSE trim(marital_status, ' ' || chr(9)) END AS marital_status, CASE WHEN trim(occupation, ' ' || chr(9)) IN ('?', '') THEN NULL ELSE trim(occupation, ' ' || chr(9)) END AS occupation, CASE WHEN trim(relationship, ' ' || chr(9)) IN ('?', '') THEN NULL ELSE trim(relationship, ' ' || chr(9)) END AS relationship, CASE WHEN trim(race, ' ' || chr(9)) IN ('?', '') THEN NULL ELSE trim(race, ' ' || chr(9)) END AS race, CASE WHEN trim(gender, ' ' || chr(9)) IN ('?', '') THEN NULL ELSE trim(gender, ' ' || chr(9)) END AS gender, CASE WHEN trim(native_country, ' ' || chr(9)) IN ('?', '') THEN NULL ELSE trim(native_country, ' ' || chr(9)) END AS native_country, CASE WHEN regexp_replace(trim(income, ' ' || chr(9)), '\.$', '') IN ('?', '') THEN NULL ELSE regexp_replace(trim(income, ' ' || chr(9)), '\.$', '') END AS income FROM census_income),
s_workclass AS (SELECT k, v FROM (SELECT lower(workclass) AS k, workclass AS v, row_number() OVER (PARTITION BY lower(workclass) ORDER BY count(*) DESC, workclass COLLATE "C") AS r FROM t WHERE workclass IS NOT NULL GROUP BY workclass) WHERE r = 1),
s_education AS (SELECT k, v FROM (SELECT lower(education) AS k, education AS v, row_number() OVER (PARTITION BY lower(education) ORDER BY count(*) DESC, education COLLATE "C") AS r FROM t WHERE education IS NOT NULL GROUP BY education) WHERE r = 1),
s_marital_status AS (SELECT k, v FROM (SELECT lower(marital_status) AS k, marital_status AS v, row_number() OVER (PARTITION BY lower(marital_status) ORDER BY count(*) DESC, marital_status COLLATE "C") AS r FROM t WHERE marital_status IS NOT NULL GROUP BY marital_status) WHERE r = 1),
s_occupation AS (SELECT k, v FROM (SELECT lower(occupation) AS k, occupation AS v, row_number() OVER (PARTITION BY lower(occupation) ORDER BY count(*) DESC, occupation COLLATE "C") AS r FROM t WHERE occupation IS NOT NULL GROUP BY occupation) WHERE r = 1),
s_relationship AS (SELECT k, v FROM (SELECT lower(relationship) AS k, relationship AS v, row_number() OVER (PARTITION BY lower(relationship) ORDER BY count(*) DESC, relationship COLLATE "C") AS r FROM t WHERE relationship IS NOT NULL GROUP BY relationship) WHERE r = 1),
s_race AS (SELECT k, v FROM (SELECT lower(race) AS k, race AS v, row_number() OVER (PARTITION BY lower(race) ORDER BY count(*) DESC, race COLLATE "C") AS r FROM t WHERE race IS NOT NULL GROUP BY race) WHERE r = 1),
s_gender AS (SELECT k, v FROM (SELECT lower(gender) AS k, gender AS v, row_number() OVER (PARTITION BY lower(gender) ORDER BY count(*) DESC, gender COLLATE "C") AS r FROM t WHERE gender IS NOT NULL GROUP BY gender) WHERE r = 1),
s_native_country AS (SELECT k, v FROM (SELECT lower(native_country) AS k, native_country AS v, row_number() OVER (PARTITION BY lower(native_country) ORDER BY count(*) DESC, native_country COLLATE "C") AS r FROM t WHERE native_country IS NOT NULL GROUP BY native_country) WHERE r = 1),
s_income AS (SELECT k, v FROM (SELECT lower(income) AS k, income AS v, row_number() OVER (PARTITION BY lower(income) ORDER BY count(*) DESC, income COLLATE "C") AS r FROM t WHERE income IS NOT NULL GROUP BY income) WHERE r = 1),
c AS (SELECT t.age, t.fnlwgt, t.educational_num, t.capital_gain, t.capital_loss, t.hours_per_week, coalesce(s_workclass.v, t.workclass) AS workclass, coalesce(s_education.v, t.education) AS education, coalesce(s_marital_status.v, t.marital_status) AS marital_status, coalesce(s_occupation.v, t.occupation) AS occupation, coalesce(s_relationship.v, t.relationship) AS relationship, coalesce(s_race.v, t.race) AS race, coalesce(s_gender.v, t.gender) AS gender, coalesce(s_native_country.v, t.native_country) AS native_country, coalesce(s_income.v, t.income) AS income FROM t LEFT JOIN s_workclass ON lower(t.workclass) = s_workclass.k LEFT JOIN s_education ON lower(t.education) = s_education.k LEFT JOIN s_marital_status ON lower(t.marital_status) = s_marital_status.k LEFT JOIN s_occupation ON lower(t.occupation) = s_occupation.k LEFT JOIN s_relationship ON lower(t.relationship) = s_relationship.k LEFT JOIN s_race ON lower(t.race) = s_race.k LEFT JOIN s_gender ON lower(t.gender) = s_gender.k LEFT JOIN s_native_country ON lower(t.native_country) = s_native_country.k LEFT JOIN s_income ON lower(t.income) = s_income.k)
SELECT age, workclass, fnlwgt, education, educational_num, marital_status, occupation, relationship, race, gender, capital_gain, capital_loss, hours_per_week, native_country, income, CAST(CASE income WHEN '>50K' THEN 1 WHEN '<=50K' THEN 0 END AS INTEGER) AS income_label FROM c
