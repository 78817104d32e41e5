-- Exact decimal buckets: total charges by 500, charge-line amounts by 100.
WITH e AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, patient_id NULLS FIRST, facility NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST, last_updated_date NULLS FIRST, registered_at NULLS FIRST, drg NULLS FIRST, race NULLS FIRST, age NULLS FIRST, cost_encounter NULLS FIRST, total_charges NULLS FIRST, diagnosis_codes NULLS FIRST, discharge_note NULLS FIRST) AS row_id
  FROM encounters
), c AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, line_no NULLS FIRST, service_at NULLS FIRST, revenue_code NULLS FIRST, units NULLS FIRST, unit_price NULLS FIRST, amount NULLS FIRST, posted_on NULLS FIRST, payer NULLS FIRST) AS row_id
  FROM charge_lines
)
SELECT 'encounters' AS source, row_id, CAST(total_charges - (total_charges % 500) + CASE WHEN abs(total_charges % 500) * 2 >= 500 THEN sign(total_charges) * 500 ELSE 0 END AS DECIMAL(38, 0)) AS bucketed FROM e
UNION ALL
SELECT 'charge_lines', row_id, CAST(amount - (amount % 100) + CASE WHEN abs(amount % 100) * 2 >= 100 THEN sign(amount) * 100 ELSE 0 END AS DECIMAL(38, 0)) FROM c
