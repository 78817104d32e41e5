-- Age widths tried until every (facility, age bucket, admission year) class has 5 rows.
WITH w AS (SELECT unnest([5, 10, 20, 40, 80, 160]) AS width),
classes AS (
  SELECT width, facility, round(age / width::DOUBLE) * width + 0.0 AS a, year(admission_date) AS y, count(*) AS n
  FROM encounters, w GROUP BY ALL
), per AS (SELECT width, count(*) AS n_classes, min(n) AS min_class_size FROM classes GROUP BY width),
first_ok AS (SELECT min(width) AS w FROM per WHERE min_class_size >= 5)
SELECT width, n_classes, min_class_size, coalesce(width = (SELECT w FROM first_ok), false) AS chosen
FROM per WHERE width <= coalesce((SELECT w FROM first_ok), 160)
