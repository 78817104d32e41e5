-- Patient records linked by equal chart or national numbers (outer spaces and letter case aside);
-- each gets the rank of the smallest record it reaches.
WITH RECURSIVE marks AS (
  SELECT patient_id, 'mrn' AS kind, lower(trim(mrn)) AS mark FROM patients WHERE trim(mrn) <> ''
  UNION ALL
  SELECT patient_id, 'national', lower(trim(national_id)) FROM patients WHERE trim(national_id) <> ''
), links AS (
  SELECT DISTINCT a.patient_id AS a, b.patient_id AS b FROM marks a JOIN marks b USING (kind, mark)
), reached AS (
  SELECT patient_id AS a, patient_id AS b FROM patients
  UNION
  SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
), persons AS (SELECT a AS patient_id, min(b) AS first, count(*) AS n_records FROM reached GROUP BY a)
SELECT patient_id, dense_rank() OVER (ORDER BY first) AS person_key, n_records FROM persons
