-- How far bucketing moved age, cost_encounter and total_charges in policy 101's release.
WITH rel AS (
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST,
      facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST,
      last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST,
      age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST,
      diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS row_id
  FROM encounters
), drawn AS (
  SELECT *, CAST(round(('0x' || substr(sha256('demo:' || row_id::VARCHAR), 1, 13))::BIGINT
                       / 4503599627370496.0 * 60 - 30) AS INTEGER) AS d
  FROM numbered
)
SELECT row_id,
       dense_rank() OVER (ORDER BY encounter_id NULLS FIRST) AS encounter_id,
       dense_rank() OVER (ORDER BY patient_id NULLS FIRST) AS patient_id,
       facility,
       admission_date + d AS admission_date,
       discharge_date + d AS discharge_date,
       last_updated_date,
       registered_at + to_hours(24 * d) AS registered_at,
       drg,
       NULL::VARCHAR AS race,
       round(age / 5.0) * 5 + 0.0 AS age,
       CASE WHEN isfinite(cost_encounter) THEN round(cost_encounter / 1000.0) * 1000 + 0.0
            ELSE cost_encounter END AS cost_encounter,
       CAST(total_charges - (total_charges % 500)
            + CASE WHEN abs(total_charges % 500) * 2 >= 500 THEN sign(total_charges) * 500 ELSE 0 END
            AS DECIMAL(38, 0)) AS total_charges,
       diagnosis_codes,
       NULL::VARCHAR AS discharge_note
FROM drawn
), orig AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST, facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST, last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST, age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST, diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS row_id
  FROM encounters
), p AS (SELECT o.*, r.age AS r_age, r.cost_encounter AS r_cost, r.total_charges AS r_total, r.admission_date AS r_adm, r.discharge_date AS r_dis, r.registered_at AS r_reg, r.patient_id AS r_pid, r.encounter_id AS r_eid FROM orig o JOIN rel r USING (row_id))
SELECT 'age' AS column_name, 5::BIGINT AS width,
       count(*) FILTER (WHERE age IS NOT NULL AND r_age <> age) AS n_changed,
       max(abs(r_age - age))::DOUBLE AS max_abs_error,
       max(abs(r_age - age)) <= 2.5 AS within_half
FROM p
UNION ALL
SELECT 'cost_encounter', 1000,
       count(*) FILTER (WHERE isfinite(cost_encounter) AND r_cost <> cost_encounter),
       max(abs(r_cost - cost_encounter)) FILTER (WHERE isfinite(cost_encounter)),
       max(abs(r_cost - cost_encounter)) FILTER (WHERE isfinite(cost_encounter)) <= 500
FROM p
UNION ALL
SELECT 'total_charges', 500,
       count(*) FILTER (WHERE total_charges IS NOT NULL AND r_total <> total_charges),
       max(abs(r_total - total_charges))::DOUBLE,
       max(abs(r_total - total_charges)) <= 250
FROM p
