-- Policy 110 on patients: race, sex, zip5 and birth_date masked independently.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY patient_id NULLS FIRST, mrn NULLS FIRST, given_name NULLS FIRST, family_name NULLS FIRST, birth_date NULLS FIRST, sex NULLS FIRST, race NULLS FIRST, zip5 NULLS FIRST, phone NULLS FIRST, email NULLS FIRST, national_id NULLS FIRST, created_at NULLS FIRST) AS row_id
  FROM patients
)
SELECT row_id,
       patient_id,
       mrn,
       given_name,
       family_name,
       dense_rank() OVER (ORDER BY birth_date NULLS FIRST) AS birth_date,
       dense_rank() OVER (ORDER BY sex NULLS FIRST) AS sex,
       dense_rank() OVER (ORDER BY race NULLS FIRST) AS race,
       dense_rank() OVER (ORDER BY zip5 NULLS FIRST) AS zip5,
       phone,
       email,
       national_id,
       created_at
FROM numbered
