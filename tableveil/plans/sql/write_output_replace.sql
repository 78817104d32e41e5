-- Suppressed patients, numbered; written twice, held once.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY patient_id NULLS FIRST, mrn NULLS FIRST, given_name NULLS FIRST, family_name NULLS FIRST, birth_date NULLS FIRST, sex NULLS FIRST, race NULLS FIRST, zip5 NULLS FIRST, phone NULLS FIRST, email NULLS FIRST, national_id NULLS FIRST, created_at NULLS FIRST) AS row_id
  FROM patients
)
SELECT row_id,
       patient_id,
       mrn,
       NULL::VARCHAR AS given_name,
       NULL::VARCHAR AS family_name,
       birth_date,
       sex,
       race,
       zip5,
       NULL::VARCHAR AS phone,
       NULL::VARCHAR AS email,
       NULL::VARCHAR AS national_id,
       created_at
FROM numbered
