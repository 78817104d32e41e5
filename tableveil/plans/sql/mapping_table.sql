-- Mapping of patient_id and encounter_id masks on numbered encounters.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST, facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST, last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST, age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST, diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS row_id
  FROM encounters
), ids AS (
  SELECT row_id, patient_id, encounter_id,
         dense_rank() OVER (ORDER BY patient_id NULLS FIRST) AS p, dense_rank() OVER (ORDER BY encounter_id NULLS FIRST) AS e
  FROM numbered
)
SELECT row_id, 'patient_id' AS column_name, CAST(patient_id AS VARCHAR) AS original_value, CAST(p AS VARCHAR) AS de_id_value FROM ids
UNION ALL
SELECT row_id, 'encounter_id', encounter_id, CAST(e AS VARCHAR) FROM ids
