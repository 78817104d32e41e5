-- One patient dictionary over three tables; keys per numbered source row.
WITH ids AS (
  SELECT patient_id FROM patients UNION SELECT patient_id FROM encounters UNION SELECT patient_id FROM observations
), dict AS (SELECT patient_id, dense_rank() OVER (ORDER BY patient_id) AS k FROM ids WHERE patient_id IS NOT NULL),
p AS (
  SELECT *, row_number() OVER (ORDER BY patient_id NULLS FIRST, mrn NULLS FIRST, given_name NULLS FIRST, family_name NULLS FIRST, birth_date NULLS FIRST, sex NULLS FIRST, race NULLS FIRST, zip5 NULLS FIRST, phone NULLS FIRST, email NULLS FIRST, national_id NULLS FIRST, created_at NULLS FIRST) AS src_row_id
  FROM patients
), e AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST, facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST, last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST, age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST, diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS src_row_id
  FROM encounters
), o AS (
  SELECT *, row_number() OVER (ORDER BY obs_id NULLS FIRST, encounter_id NULLS FIRST, patient_id NULLS FIRST, observed_at NULLS FIRST, received_at NULLS FIRST, code NULLS FIRST, value NULLS FIRST, unit NULLS FIRST) AS src_row_id
  FROM observations
)
SELECT 'patients' AS source, src_row_id, k AS patient_key FROM p LEFT JOIN dict USING (patient_id)
UNION ALL SELECT 'encounters', src_row_id, k FROM e LEFT JOIN dict USING (patient_id)
UNION ALL SELECT 'observations', src_row_id, k FROM o LEFT JOIN dict USING (patient_id)
