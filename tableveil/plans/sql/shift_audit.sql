-- Per released row of policy 101: its offset, consistency across shifted columns, bounds.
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
)
SELECT r.row_id, CAST(r.admission_date - o.admission_date AS INTEGER) AS offset_days,
       coalesce((r.discharge_date IS NULL AND o.discharge_date IS NULL OR r.discharge_date - o.discharge_date = r.admission_date - o.admission_date)
         AND epoch_us(r.registered_at) - epoch_us(o.registered_at) = CAST(r.admission_date - o.admission_date AS BIGINT) * 86400000000, false) AS consistent,
       (r.admission_date - o.admission_date) BETWEEN -30 AND 30 AS in_bounds
FROM rel r JOIN orig o USING (row_id)
