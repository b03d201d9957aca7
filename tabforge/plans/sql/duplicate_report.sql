SELECT age, workclass, fnlwgt, education, educational_num, marital_status, occupation, relationship, race, gender,
       capital_gain, capital_loss, hours_per_week, native_country, income, count(*) AS copies
FROM census_income GROUP BY ALL HAVING count(*) > 1
