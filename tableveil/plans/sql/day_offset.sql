-- One offset per encounter row id, bounds [20, -5], seed 'demo'.
WITH ids AS (SELECT row_number() OVER () AS row_id FROM encounters)
SELECT row_id, CAST(round(('0x' || substr(sha256('demo:' || row_id::VARCHAR), 1, 13))::BIGINT / 4503599627370496.0 * 25 + -5) AS INTEGER) AS offset_days FROM ids
