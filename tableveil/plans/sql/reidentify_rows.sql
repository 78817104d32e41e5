-- Released keys of policy 101 with the original numbers of their rows.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST, facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST, last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST, age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST, diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS row_id
  FROM encounters
)
SELECT row_id, dense_rank() OVER (ORDER BY patient_id NULLS FIRST) AS patient_key, dense_rank() OVER (ORDER BY encounter_id NULLS FIRST) AS encounter_key,
       patient_id AS original_patient_id, encounter_id AS original_encounter_id FROM numbered
