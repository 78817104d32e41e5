-- Released patients (birth dates moved by up to 120 days) that could be each patient, by sex, postcode and birth date.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY patient_id NULLS FIRST, mrn NULLS FIRST, given_name NULLS FIRST, family_name NULLS FIRST, birth_date NULLS FIRST, sex NULLS FIRST, race NULLS FIRST, zip5 NULLS FIRST, phone NULLS FIRST, email NULLS FIRST, national_id NULLS FIRST, created_at NULLS FIRST) AS row_id
  FROM patients
), drawn AS (SELECT *, CAST(round(('0x' || substr(sha256('demo:' || row_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 * 240 + -120) AS INTEGER) AS d FROM numbered), released AS (SELECT sex, zip5, birth_date + d AS birth_date FROM drawn)
SELECT p.patient_id, count(*) AS n_candidates, count(*) = 1 AS singled_out
FROM patients p JOIN released r
  ON r.sex = p.sex AND r.zip5 = p.zip5 AND r.birth_date BETWEEN p.birth_date - 120 AND p.birth_date + 120
GROUP BY p.patient_id
