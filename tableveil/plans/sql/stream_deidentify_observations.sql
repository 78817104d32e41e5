-- The vitals feed de-identified with fixed dictionaries: patient and visit keys are dense ranks of
-- the distinct non-NULL ids in patients and encounters; one offset per obs_id in [-7, 7]; values
-- bucketed by 5.
WITH pk AS (
  SELECT patient_id, dense_rank() OVER (ORDER BY patient_id) AS patient_key
  FROM (SELECT DISTINCT patient_id FROM patients WHERE patient_id IS NOT NULL)
), ek AS (
  SELECT encounter_id, dense_rank() OVER (ORDER BY encounter_id) AS encounter_key
  FROM (SELECT DISTINCT encounter_id FROM encounters WHERE encounter_id IS NOT NULL)
), drawn AS (
  SELECT o.*, CAST(round(('0x' || substr(sha256('demo:obs:' || obs_id::VARCHAR), 1, 13))::BIGINT
                          / 4503599627370496.0 * 14 - 7) AS INTEGER) AS d
  FROM observations o
)
SELECT obs_id, encounter_key, patient_key,
       observed_at + to_hours(24 * d) AS observed_at,
       received_at + to_hours(24 * d) AS received_at,
       code,
       CASE WHEN isfinite(value) THEN round(value / 5.0) * 5 + 0.0 ELSE value END AS value,
       unit
FROM drawn LEFT JOIN ek USING (encounter_id) LEFT JOIN pk USING (patient_id)
