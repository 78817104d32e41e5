-- The vitals feed with resent copies dropped: copies share obs_id and are identical rows.
SELECT DISTINCT * FROM observations
