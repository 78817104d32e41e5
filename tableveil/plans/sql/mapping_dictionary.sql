-- Policy 101's mapping reduced to one entry per column and original value.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST, facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST, last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST, age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST, diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS row_id
  FROM encounters
), ids AS (
  SELECT patient_id, encounter_id, dense_rank() OVER (ORDER BY patient_id NULLS FIRST) AS p, dense_rank() OVER (ORDER BY encounter_id NULLS FIRST) AS e FROM numbered
)
SELECT 'patient_id' AS column_name, CAST(patient_id AS VARCHAR) AS original_value, CAST(min(p) AS VARCHAR) AS de_id_value, count(*) AS n_rows FROM ids GROUP BY patient_id
UNION ALL
SELECT 'encounter_id', encounter_id, CAST(min(e) AS VARCHAR), count(*) FROM ids GROUP BY encounter_id
