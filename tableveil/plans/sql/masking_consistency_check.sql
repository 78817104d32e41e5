-- Equality, order and gap-freeness of the two masks in policy 101's release.
WITH rel AS (
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST,
      facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST,
      last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST,
      age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST,
      diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS row_id
  FROM encounters
), drawn AS (
  SELECT *, CAST(round(('0x' || substr(sha256('demo:' || row_id::VARCHAR), 1, 13))::BIGINT
                       / 4503599627370496.0 * 60 - 30) AS INTEGER) AS d
  FROM numbered
)
SELECT row_id,
       dense_rank() OVER (ORDER BY encounter_id NULLS FIRST) AS encounter_id,
       dense_rank() OVER (ORDER BY patient_id NULLS FIRST) AS patient_id,
       facility,
       admission_date + d AS admission_date,
       discharge_date + d AS discharge_date,
       last_updated_date,
       registered_at + to_hours(24 * d) AS registered_at,
       drg,
       NULL::VARCHAR AS race,
       round(age / 5.0) * 5 + 0.0 AS age,
       CASE WHEN isfinite(cost_encounter) THEN round(cost_encounter / 1000.0) * 1000 + 0.0
            ELSE cost_encounter END AS cost_encounter,
       CAST(total_charges - (total_charges % 500)
            + CASE WHEN abs(total_charges % 500) * 2 >= 500 THEN sign(total_charges) * 500 ELSE 0 END
            AS DECIMAL(38, 0)) AS total_charges,
       diagnosis_codes,
       NULL::VARCHAR AS discharge_note
FROM drawn
), orig AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST, facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST, last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST, age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST, diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS row_id
  FROM encounters
), p AS (SELECT o.*, r.age AS r_age, r.cost_encounter AS r_cost, r.total_charges AS r_total, r.admission_date AS r_adm, r.discharge_date AS r_dis, r.registered_at AS r_reg, r.patient_id AS r_pid, r.encounter_id AS r_eid FROM orig o JOIN rel r USING (row_id)),
pairs_p AS (SELECT DISTINCT patient_id AS v, r_pid AS id FROM p),
pairs_e AS (SELECT DISTINCT encounter_id AS v, r_eid AS id FROM p),
rank_p AS (SELECT v, id, dense_rank() OVER (ORDER BY v NULLS FIRST) AS expect FROM pairs_p),
rank_e AS (SELECT v, id, dense_rank() OVER (ORDER BY v NULLS FIRST) AS expect FROM pairs_e)
SELECT 'patient_id' AS column_name,
       (SELECT count(*) FROM (SELECT DISTINCT patient_id FROM p)) AS n_values,
       (SELECT count(DISTINCT id) FROM pairs_p) AS n_ids,
       (SELECT max(id) FROM pairs_p) AS max_id,
       (SELECT count(*) FROM pairs_p) = (SELECT count(*) FROM (SELECT DISTINCT patient_id FROM p))
         AND (SELECT count(*) FROM pairs_p) = (SELECT count(DISTINCT id) FROM pairs_p) AS one_to_one,
       (SELECT count(*) FILTER (WHERE id <> expect) = 0 FROM rank_p) AS order_kept
UNION ALL
SELECT 'encounter_id',
       (SELECT count(*) FROM (SELECT DISTINCT encounter_id FROM p)),
       (SELECT count(DISTINCT id) FROM pairs_e),
       (SELECT max(id) FROM pairs_e),
       (SELECT count(*) FROM pairs_e) = (SELECT count(*) FROM (SELECT DISTINCT encounter_id FROM p))
         AND (SELECT count(*) FROM pairs_e) = (SELECT count(DISTINCT id) FROM pairs_e),
       (SELECT count(*) FILTER (WHERE id <> expect) = 0 FROM rank_e)
