-- Policy 103 on patients: masks, birth dates shifted in [-120, 120], identifiers blanked.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY patient_id NULLS FIRST, mrn NULLS FIRST, given_name NULLS FIRST, family_name NULLS FIRST, birth_date NULLS FIRST, sex NULLS FIRST, race NULLS FIRST, zip5 NULLS FIRST, phone NULLS FIRST, email NULLS FIRST, national_id NULLS FIRST, created_at NULLS FIRST) AS row_id
  FROM patients
), drawn AS (SELECT *, CAST(round(('0x' || substr(sha256('demo:' || row_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 * 240 + -120) AS INTEGER) AS d FROM numbered)
SELECT row_id,
       dense_rank() OVER (ORDER BY patient_id NULLS FIRST) AS patient_id,
       dense_rank() OVER (ORDER BY mrn NULLS FIRST) AS mrn,
       NULL::VARCHAR AS given_name,
       NULL::VARCHAR AS family_name,
       birth_date + d AS birth_date,
       sex,
       race,
       zip5,
       NULL::VARCHAR AS phone,
       NULL::VARCHAR AS email,
       NULL::VARCHAR AS national_id,
       created_at
FROM drawn
