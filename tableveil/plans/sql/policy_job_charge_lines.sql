-- Policy 104 on charge lines: reversed bounds, decimal buckets, payer blanked.
WITH numbered AS (
  SELECT *, row_number() OVER (ORDER BY encounter_id NULLS FIRST, line_no NULLS FIRST, service_at NULLS FIRST, revenue_code NULLS FIRST, units NULLS FIRST, unit_price NULLS FIRST, amount NULLS FIRST, posted_on NULLS FIRST, payer NULLS FIRST) AS row_id
  FROM charge_lines
), drawn AS (SELECT *, CAST(round(('0x' || substr(sha256('demo:' || row_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 * 20 + -10) AS INTEGER) AS d FROM numbered)
SELECT row_id,
       dense_rank() OVER (ORDER BY encounter_id NULLS FIRST) AS encounter_id,
       line_no,
       service_at + to_days(d) AS service_at,
       revenue_code,
       units,
       CAST(unit_price - (unit_price % 25) + CASE WHEN abs(unit_price % 25) * 2 >= 25 THEN sign(unit_price) * 25 ELSE 0 END AS DECIMAL(38, 0)) AS unit_price,
       CAST(amount - (amount % 100) + CASE WHEN abs(amount % 100) * 2 >= 100 THEN sign(amount) * 100 ELSE 0 END AS DECIMAL(38, 0)) AS amount,
       posted_on + d AS posted_on,
       NULL::VARCHAR AS payer
FROM drawn
