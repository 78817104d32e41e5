-- Policy 102: a numbered copy of encounters.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST, facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST, last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST, age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST, diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS row_id
  FROM encounters
)
SELECT row_id, encounter_id, patient_id, facility, admission_date, discharge_date, last_updated_date, registered_at, drg, race, age, cost_encounter, total_charges, diagnosis_codes, discharge_note FROM numbered
