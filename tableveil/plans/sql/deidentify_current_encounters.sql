-- Latest version per visit, then policy 101's rules.
WITH cur AS (
  SELECT encounter_id, patient_id, facility, admission_date, discharge_date, last_updated_date, registered_at, drg, race, age, cost_encounter, total_charges, diagnosis_codes, discharge_note FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY last_updated_date DESC, encounter_id DESC NULLS LAST, patient_id DESC NULLS LAST, facility DESC NULLS LAST, admission_date DESC NULLS LAST, discharge_date DESC NULLS LAST, last_updated_date DESC NULLS LAST, registered_at DESC NULLS LAST, drg DESC NULLS LAST, race DESC NULLS LAST, age DESC NULLS LAST, cost_encounter DESC NULLS LAST, total_charges DESC NULLS LAST, diagnosis_codes DESC NULLS LAST, discharge_note DESC NULLS LAST) AS rn
    FROM encounters) WHERE rn = 1
), numbered AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST,
      facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST,
      last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST,
      age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST,
      diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS row_id
  FROM cur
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
