-- Observation table of loads before 2025-05-15, upserted with the later loads: latest load per observation.
WITH existing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY base_date, base_time, category, nx, ny ORDER BY created_date DESC, obsr_value DESC NULLS LAST) AS rn
    FROM weather_obs WHERE created_date < TIMESTAMP '2025-05-15 00:00:00')
  WHERE rn = 1),
both_sides AS (
  SELECT *, 0 AS from_batch FROM existing
  UNION ALL
  SELECT *, 1 AS from_batch FROM weather_obs WHERE created_date >= TIMESTAMP '2025-05-15 00:00:00')
SELECT base_date, base_time, category, nx, ny, obsr_value, created_date
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY base_date, base_time, category, nx, ny
    ORDER BY created_date DESC, from_batch DESC, obsr_value DESC NULLS LAST) AS rn
  FROM both_sides)
WHERE rn = 1
