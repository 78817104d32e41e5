-- Policy 105 on observations: masks, instants moved by 24-hour days, values bucketed by 5.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY obs_id NULLS FIRST, encounter_id NULLS FIRST, patient_id NULLS FIRST, observed_at NULLS FIRST, received_at NULLS FIRST, code NULLS FIRST, value NULLS FIRST, unit NULLS FIRST) AS row_id
  FROM observations
), drawn AS (SELECT *, CAST(round(('0x' || substr(sha256('demo:' || row_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 * 14 + -7) AS INTEGER) AS d FROM numbered)
SELECT row_id,
       obs_id,
       dense_rank() OVER (ORDER BY encounter_id NULLS FIRST) AS encounter_id,
       dense_rank() OVER (ORDER BY patient_id NULLS FIRST) AS patient_id,
       observed_at + to_hours(24 * d) AS observed_at,
       received_at + to_hours(24 * d) AS received_at,
       code,
       CASE WHEN isfinite(value) THEN round(value / 5.0) * 5 + 0.0 ELSE value END AS value,
       unit
FROM drawn
