-- Costs rounded to the nearest multiple of 1000; NULL, NaN and infinities kept.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST, facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST, last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST, age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST, diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS row_id
  FROM encounters
)
SELECT row_id, CASE WHEN isfinite(cost_encounter) THEN round(cost_encounter / 1000.0) * 1000 + 0.0 ELSE cost_encounter END AS cost_encounter FROM numbered
