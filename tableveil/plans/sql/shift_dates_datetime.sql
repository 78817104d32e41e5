-- Charge-line wall-clock times and posting dates moved together, bounds [10, -10].
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, line_no NULLS FIRST, service_at NULLS FIRST, revenue_code NULLS FIRST, units NULLS FIRST, unit_price NULLS FIRST, amount NULLS FIRST, posted_on NULLS FIRST, payer NULLS FIRST) AS row_id
  FROM charge_lines
), drawn AS (SELECT *, CAST(round(('0x' || substr(sha256('demo:' || row_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 * 20 + -10) AS INTEGER) AS d FROM numbered)
SELECT row_id, service_at + to_days(d) AS service_at, posted_on + d AS posted_on FROM drawn
