-- Two-batch release: ids issued by the base batch kept, new values appended in order.
WITH base AS (SELECT * FROM encounters WHERE last_updated_date < DATE '2023-01-01'),
upd AS (SELECT * FROM encounters WHERE last_updated_date >= DATE '2023-01-01'),
be AS (SELECT v, dense_rank() OVER (ORDER BY v NULLS FIRST) AS id FROM (SELECT DISTINCT encounter_id AS v FROM base)),
bp AS (SELECT v, dense_rank() OVER (ORDER BY v NULLS FIRST) AS id FROM (SELECT DISTINCT patient_id AS v FROM base)),
ne AS (SELECT v, (SELECT coalesce(max(id), 0) FROM be) + dense_rank() OVER (ORDER BY v NULLS FIRST) AS id
       FROM (SELECT DISTINCT encounter_id AS v FROM upd) u WHERE NOT EXISTS (SELECT 1 FROM be WHERE be.v IS NOT DISTINCT FROM u.v)),
np AS (SELECT v, (SELECT coalesce(max(id), 0) FROM bp) + dense_rank() OVER (ORDER BY v NULLS FIRST) AS id
       FROM (SELECT DISTINCT patient_id AS v FROM upd) u WHERE NOT EXISTS (SELECT 1 FROM bp WHERE bp.v IS NOT DISTINCT FROM u.v)),
de AS (SELECT * FROM be UNION ALL SELECT * FROM ne),
dp AS (SELECT * FROM bp UNION ALL SELECT * FROM np),
cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY last_updated_date DESC, encounter_id DESC NULLS LAST, patient_id DESC NULLS LAST, facility DESC NULLS LAST, admission_date DESC NULLS LAST, discharge_date DESC NULLS LAST, last_updated_date DESC NULLS LAST, registered_at DESC NULLS LAST, drg DESC NULLS LAST, race DESC NULLS LAST, age DESC NULLS LAST, cost_encounter DESC NULLS LAST, total_charges DESC NULLS LAST, diagnosis_codes DESC NULLS LAST, discharge_note DESC NULLS LAST) AS rn
    FROM encounters) WHERE rn = 1
)
SELECT de.id AS encounter_key, dp.id AS patient_key, facility, admission_date, discharge_date, last_updated_date, drg, age, cost_encounter
FROM cur JOIN de ON de.v IS NOT DISTINCT FROM cur.encounter_id JOIN dp ON dp.v IS NOT DISTINCT FROM cur.patient_id
