-- Encounters, charge lines and observations moved by one offset per visit.
WITH e AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST, facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST, last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST, age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST, diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS src_row_id
  FROM encounters
), c AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, line_no NULLS FIRST, service_at NULLS FIRST, revenue_code NULLS FIRST, units NULLS FIRST, unit_price NULLS FIRST, amount NULLS FIRST, posted_on NULLS FIRST, payer NULLS FIRST) AS src_row_id
  FROM charge_lines
), o AS (
  SELECT *, row_number() OVER (ORDER BY obs_id NULLS FIRST, encounter_id NULLS FIRST, patient_id NULLS FIRST, observed_at NULLS FIRST, received_at NULLS FIRST, code NULLS FIRST, value NULLS FIRST, unit NULLS FIRST) AS src_row_id
  FROM observations
),
u AS (
  SELECT 'encounters' AS source, src_row_id, encounter_id, admission_date AS day FROM e
  UNION ALL SELECT 'charge_lines', src_row_id, encounter_id, CAST(service_at AS DATE) FROM c
  UNION ALL SELECT 'observations', src_row_id, encounter_id, CAST(timezone('UTC', observed_at) AS DATE) FROM o
), drawn AS (SELECT *, CAST(round(('0x' || substr(sha256('demo:encounter:' || encounter_id), 1, 13))::BIGINT / 4503599627370496.0 * 30 + -15) AS INTEGER) AS d FROM u)
SELECT source, src_row_id, encounter_id, d AS offset_days, day + d AS shifted_day FROM drawn
