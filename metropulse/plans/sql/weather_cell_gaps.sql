-- Per city grid cell and day of the observed span: hours with a temperature observation, and hours without.
WITH span AS (SELECT MIN(base_date) AS lo, MAX(base_date) AS hi FROM weather_obs),
days AS (SELECT CAST(d AS DATE) AS base_date FROM span, generate_series(span.lo, span.hi, INTERVAL 1 DAY) g(d)),
cells AS (SELECT DISTINCT nx, ny FROM district_grid),
seen AS (
  SELECT nx, ny, base_date, COUNT(DISTINCT base_time) AS observed_hours
  FROM weather_obs WHERE category = 'T1H' AND obsr_value IS NOT NULL GROUP BY nx, ny, base_date)
SELECT c.nx, c.ny, d.base_date, COALESCE(s.observed_hours, 0) AS observed_hours,
       24 - COALESCE(s.observed_hours, 0) AS missing_hours
FROM cells c, days d LEFT JOIN seen s ON s.nx = c.nx AND s.ny = c.ny AND s.base_date = d.base_date
