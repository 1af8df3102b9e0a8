-- Observations whose value changed between loads, with first and last versions.
WITH k AS (
  SELECT base_date, base_time, category, nx, ny, COUNT(*) AS versions, COUNT(DISTINCT obsr_value) AS distinct_values,
         MIN(created_date) AS first_loaded, MAX(created_date) AS last_loaded
  FROM weather_obs GROUP BY ALL HAVING COUNT(DISTINCT obsr_value) >= 2),
firsts AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY base_date, base_time, category, nx, ny
                 ORDER BY created_date ASC, obsr_value ASC NULLS LAST) AS rn FROM weather_obs) WHERE rn = 1),
lasts AS (
  SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY base_date, base_time, category, nx, ny
                 ORDER BY created_date DESC, obsr_value DESC NULLS LAST) AS rn FROM weather_obs) WHERE rn = 1)
SELECT k.base_date, k.base_time, k.category, k.nx, k.ny, k.versions, k.distinct_values,
       f.obsr_value AS first_value, l.obsr_value AS last_value, k.first_loaded, k.last_loaded
FROM k JOIN firsts f USING (base_date, base_time, category, nx, ny) JOIN lasts l USING (base_date, base_time, category, nx, ny)
