-- On-time and late vitals per UTC day and code, with the longest delay.
SELECT CAST(timezone('UTC', observed_at) AS DATE) AS observed_day, code,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(observed_at) <= 86400000000) AS n_on_time,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(observed_at) > 86400000000) AS n_late,
       max((epoch_us(received_at) - epoch_us(observed_at)) / 3600000000.0) AS max_delay_hours
FROM observations GROUP BY ALL
