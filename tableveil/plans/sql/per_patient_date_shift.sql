-- Encounter dates moved by one offset per patient (rows without one by their row).
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST, facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST, last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST, age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST, diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS row_id
  FROM encounters
), drawn AS (
  SELECT *, CASE WHEN patient_id IS NULL THEN CAST(round(('0x' || substr(sha256('demo:' || row_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 * 60 + -30) AS INTEGER)
                 ELSE CAST(round(('0x' || substr(sha256('demo:patient:' || patient_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 * 60 + -30) AS INTEGER) END AS d
  FROM numbered
)
SELECT row_id, patient_id, admission_date + d AS admission_date, discharge_date + d AS discharge_date,
       last_updated_date + d AS last_updated_date, registered_at + to_hours(24 * d) AS registered_at
FROM drawn
