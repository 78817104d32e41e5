-- Encounter costs with facility type; masks, shifts in [-15, 15], buckets by 10 and 1000.
WITH src AS (
  SELECT patient_id, encounter_id, admission_date, discharge_date, facility_type, drg, age, cost_encounter
  FROM encounters JOIN facilities ON facility = facility_id
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY patient_id NULLS FIRST, encounter_id NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST, facility_type NULLS FIRST, drg NULLS FIRST, age NULLS FIRST, cost_encounter NULLS FIRST) AS row_id
  FROM src
),
drawn AS (SELECT *, CAST(round(('0x' || substr(sha256('demo:' || row_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 * 30 + -15) AS INTEGER) AS d FROM numbered)
SELECT row_id, dense_rank() OVER (ORDER BY patient_id NULLS FIRST) AS patient_id, dense_rank() OVER (ORDER BY encounter_id NULLS FIRST) AS encounter_id,
       admission_date + d AS admission_date, discharge_date + d AS discharge_date, facility_type, drg,
       round(age / 10.0) * 10 + 0.0 AS age, CASE WHEN isfinite(cost_encounter) THEN round(cost_encounter / 1000.0) * 1000 + 0.0 ELSE cost_encounter END AS cost_encounter
FROM drawn
