-- The last loaded version of each weather observation.
SELECT base_date, base_time, category, nx, ny, obsr_value, created_date
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY base_date, base_time, category, nx, ny
    ORDER BY created_date DESC, obsr_value DESC NULLS LAST) AS rn
  FROM weather_obs)
WHERE rn = 1
