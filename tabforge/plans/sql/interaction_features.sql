WITH w AS (
SELECT id,
  coalesce(CAST(customer_age AS DOUBLE), 0.0) AS "f0",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) AS "f1",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) AS "f2",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) AS "f3",
  coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) AS "f4",
  coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f5",
  coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f6",
  coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f7",
  coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f8",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) AS "f9",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) AS "f10",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) AS "f11",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) AS "f12",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f13",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f14",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f15",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f16",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) AS "f17",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) AS "f18",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) AS "f19",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f20",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f21",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f22",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f23",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) AS "f24",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) AS "f25",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f26",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f27",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f28",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f29",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) AS "f30",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f31",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f32",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f33",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f34",
  coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f35",
  coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f36",
  coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f37",
  coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f38",
  coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f39",
  coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f40",
  coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f41",
  coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f42",
  coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f43",
  coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f44",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) AS "f45",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) AS "f46",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) AS "f47",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f48",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f49",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f50",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f51",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) AS "f52",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) AS "f53",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f54",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f55",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f56",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f57",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) AS "f58",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f59",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f60",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f61",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f62",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f63",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f64",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f65",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f66",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f67",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f68",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f69",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f70",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f71",
  coalesce(CAST(customer_age AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f72",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) AS "f73",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) AS "f74",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f75",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f76",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f77",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f78",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) AS "f79",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f80",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f81",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f82",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f83",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f84",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f85",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f86",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f87",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f88",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f89",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f90",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f91",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f92",
  coalesce(CAST(contact_time_minutes AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f93",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) AS "f94",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f95",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f96",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f97",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f98",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f99",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f100",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f101",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f102",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f103",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f104",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f105",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f106",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f107",
  coalesce(CAST(contact_attempt_count AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f108",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) AS "f109",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f110",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f111",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f112",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f113",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f114",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f115",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f116",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f117",
  coalesce(CAST(prior_contact_count AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f118",
  coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) AS "f119",
  coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f120",
  coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f121",
  coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f122",
  coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f123",
  coalesce(CAST(economic_activity_change AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f124",
  coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) AS "f125",
  coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f126",
  coalesce(CAST(consumer_price_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f127",
  coalesce(CAST(consumer_confidence_index AS DOUBLE), 0.0) * coalesce(CAST(reference_interest_rate AS DOUBLE), 0.0) * coalesce(CAST(employment_level_index AS DOUBLE), 0.0) AS "f128"
FROM campaign_history
), l AS (UNPIVOT w ON COLUMNS(* EXCLUDE (id)) INTO NAME k VALUE value)
SELECT id, ['customer_age', 'contact_time_minutes', 'contact_attempt_count', 'prior_contact_count', 'economic_activity_change', 'consumer_price_index', 'consumer_confidence_index', 'reference_interest_rate', 'employment_level_index', 'customer_age x contact_time_minutes', 'customer_age x contact_attempt_count', 'customer_age x prior_contact_count', 'customer_age x economic_activity_change', 'customer_age x consumer_price_index', 'customer_age x consumer_confidence_index', 'customer_age x reference_interest_rate', 'customer_age x employment_level_index', 'contact_time_minutes x contact_attempt_count', 'contact_time_minutes x prior_contact_count', 'contact_time_minutes x economic_activity_change', 'contact_time_minutes x consumer_price_index', 'contact_time_minutes x consumer_confidence_index', 'contact_time_minutes x reference_interest_rate', 'contact_time_minutes x employment_level_index', 'contact_attempt_count x prior_contact_count', 'contact_attempt_count x economic_activity_change', 'contact_attempt_count x consumer_price_index', 'contact_attempt_count x consumer_confidence_index', 'contact_attempt_count x reference_interest_rate', 'contact_attempt_count x employment_level_index', 'prior_contact_count x economic_activity_change', 'prior_contact_count x consumer_price_index', 'prior_contact_count x consumer_confidence_index', 'prior_contact_count x reference_interest_rate', 'prior_contact_count x employment_level_index', 'economic_activity_change x consumer_price_index', 'economic_activity_change x consumer_confidence_index', 'economic_activity_change x reference_interest_rate', 'economic_activity_change x employment_level_index', 'consumer_price_index x consumer_confidence_index', 'consumer_price_index x reference_interest_rate', 'consumer_price_index x employment_level_index', 'consumer_confidence_index x reference_interest_rate', 'consumer_confidence_index x employment_level_index', 'reference_interest_rate x employment_level_index', 'customer_age x contact_time_minutes x contact_attempt_count', 'customer_age x contact_time_minutes x prior_contact_count', 'customer_age x contact_time_minutes x economic_activity_change', 'customer_age x contact_time_minutes x consumer_price_index', 'customer_age x contact_time_minutes x consumer_confidence_index', 'customer_age x contact_time_minutes x reference_interest_rate', 'customer_age x contact_time_minutes x employment_level_index', 'customer_age x contact_attempt_count x prior_contact_count', 'customer_age x contact_attempt_count x economic_activity_change', 'customer_age x contact_attempt_count x consumer_price_index', 'customer_age x contact_attempt_count x consumer_confidence_index', 'customer_age x contact_attempt_count x reference_interest_rate', 'customer_age x contact_attempt_count x employment_level_index', 'customer_age x prior_contact_count x economic_activity_change', 'customer_age x prior_contact_count x consumer_price_index', 'customer_age x prior_contact_count x consumer_confidence_index', 'customer_age x prior_contact_count x reference_interest_rate', 'customer_age x prior_contact_count x employment_level_index', 'customer_age x economic_activity_change x consumer_price_index', 'customer_age x economic_activity_change x consumer_confidence_index', 'customer_age x economic_activity_change x reference_interest_rate', 'customer_age x economic_activity_change x employment_level_index', 'customer_age x consumer_price_index x consumer_confidence_index', 'customer_age x consumer_price_index x reference_interest_rate', 'customer_age x consumer_price_index x employment_level_index', 'customer_age x consumer_confidence_index x reference_interest_rate', 'customer_age x consumer_confidence_index x employment_level_index', 'customer_age x reference_interest_rate x employment_level_index', 'contact_time_minutes x contact_attempt_count x prior_contact_count', 'contact_time_minutes x contact_attempt_count x economic_activity_change', 'contact_time_minutes x contact_attempt_count x consumer_price_index', 'contact_time_minutes x contact_attempt_count x consumer_confidence_index', 'contact_time_minutes x contact_attempt_count x reference_interest_rate', 'contact_time_minutes x contact_attempt_count x employment_level_index', 'contact_time_minutes x prior_contact_count x economic_activity_change', 'contact_time_minutes x prior_contact_count x consumer_price_index', 'contact_time_minutes x prior_contact_count x consumer_confidence_index', 'contact_time_minutes x prior_contact_count x reference_interest_rate', 'contact_time_minutes x prior_contact_count x employment_level_index', 'contact_time_minutes x economic_activity_change x consumer_price_index', 'contact_time_minutes x economic_activity_change x consumer_confidence_index', 'contact_time_minutes x economic_activity_change x reference_interest_rate', 'contact_time_minutes x economic_activity_change x employment_level_index', 'contact_time_minutes x consumer_price_index x consumer_confidence_index', 'contact_time_minutes x consumer_price_index x reference_interest_rate', 'contact_time_minutes x consumer_price_index x employment_level_index', 'contact_time_minutes x consumer_confidence_index x reference_interest_rate', 'contact_time_minutes x consumer_confidence_index x employment_level_index', 'contact_time_minutes x reference_interest_rate x employment_level_index', 'contact_attempt_count x prior_contact_count x economic_activity_change', 'contact_attempt_count x prior_contact_count x consumer_price_index', 'contact_attempt_count x prior_contact_count x consumer_confidence_index', 'contact_attempt_count x prior_contact_count x reference_interest_rate', 'contact_attempt_count x prior_contact_count x employment_level_index', 'contact_attempt_count x economic_activity_change x consumer_price_index', 'contact_attempt_count x economic_activity_change x consumer_confidence_index', 'contact_attempt_count x economic_activity_change x reference_interest_rate', 'contact_attempt_count x economic_activity_change x employment_level_index', 'contact_attempt_count x consumer_price_index x consumer_confidence_index', 'contact_attempt_count x consumer_price_index x reference_interest_rate', 'contact_attempt_count x consumer_price_index x employment_level_index', 'contact_attempt_count x consumer_confidence_index x reference_interest_rate', 'contact_attempt_count x consumer_confidence_index x employment_level_index', 'contact_attempt_count x reference_interest_rate x employment_level_index', 'prior_contact_count x economic_activity_change x consumer_price_index', 'prior_contact_count x economic_activity_change x consumer_confidence_index', 'prior_contact_count x economic_activity_change x reference_interest_rate', 'prior_contact_count x economic_activity_change x employment_level_index', 'prior_contact_count x consumer_price_index x consumer_confidence_index', 'prior_contact_count x consumer_price_index x reference_interest_rate', 'prior_contact_count x consumer_price_index x employment_level_index', 'prior_contact_count x consumer_confidence_index x reference_interest_rate', 'prior_contact_count x consumer_confidence_index x employment_level_index', 'prior_contact_count x reference_interest_rate x employment_level_index', 'economic_activity_change x consumer_price_index x consumer_confidence_index', 'economic_activity_change x consumer_price_index x reference_interest_rate', 'economic_activity_change x consumer_price_index x employment_level_index', 'economic_activity_change x consumer_confidence_index x reference_interest_rate', 'economic_activity_change x consumer_confidence_index x employment_level_index', 'economic_activity_change x reference_interest_rate x employment_level_index', 'consumer_price_index x consumer_confidence_index x reference_interest_rate', 'consumer_price_index x consumer_confidence_index x employment_level_index', 'consumer_price_index x reference_interest_rate x employment_level_index', 'consumer_confidence_index x reference_interest_rate x employment_level_index'][CAST(substr(k, 2) AS INTEGER) + 1] AS feature, value FROM l
