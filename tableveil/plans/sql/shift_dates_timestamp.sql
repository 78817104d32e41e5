-- Observation instants moved by whole 24-hour days, bounds [-7, 7].
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY obs_id NULLS FIRST, encounter_id NULLS FIRST, patient_id NULLS FIRST, observed_at NULLS FIRST, received_at NULLS FIRST, code NULLS FIRST, value NULLS FIRST, unit NULLS FIRST) AS row_id
  FROM observations
), drawn AS (SELECT *, CAST(round(('0x' || substr(sha256('demo:' || row_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 * 14 + -7) AS INTEGER) AS d FROM numbered)
SELECT row_id, observed_at + to_hours(24 * d) AS observed_at, received_at + to_hours(24 * d) AS received_at FROM drawn
