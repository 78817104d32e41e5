-- One row per stay with its largest value of each vital; stays and patients ranked, instants moved by the stay's offset.
WITH peaks AS (
  SELECT encounter_id, code, max(value) AS peak FROM observations GROUP BY ALL
), stays AS (
  SELECT o.*, p.peaks, row_number() OVER (ORDER BY encounter_id) AS row_id
  FROM (SELECT encounter_id, max(patient_id) AS patient_id, min(observed_at) AS first_at, max(observed_at) AS last_at
        FROM observations GROUP BY encounter_id) o
  JOIN (SELECT encounter_id, map_from_entries(list((code, peak) ORDER BY code)) AS peaks FROM peaks GROUP BY encounter_id) p
  USING (encounter_id)
), drawn AS (
  SELECT *, CAST(round(('0x' || substr(sha256('demo:' || row_id::VARCHAR), 1, 13))::BIGINT
                       / 4503599627370496.0 * 14 - 7) AS INTEGER) AS d
  FROM stays
)
SELECT row_id,
       dense_rank() OVER (ORDER BY encounter_id) AS encounter_id,
       dense_rank() OVER (ORDER BY patient_id NULLS FIRST) AS patient_id,
       first_at + to_hours(24 * d) AS first_at,
       last_at + to_hours(24 * d) AS last_at,
       peaks
FROM drawn
