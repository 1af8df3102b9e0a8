-- Daily air table of loads before 2025-05-15, merged with the later loads: latest reading per district and day.
WITH existing AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY msr_date, msrstename
      ORDER BY msr_time DESC, created_date DESC, msradmcode DESC NULLS LAST, maxindex DESC NULLS LAST,
               grade DESC NULLS LAST, pollutant DESC NULLS LAST, nitrogen DESC NULLS LAST, ozone DESC NULLS LAST,
               carbon DESC NULLS LAST, sulfurous DESC NULLS LAST, pm10 DESC NULLS LAST, pm25 DESC NULLS LAST) AS rn
    FROM air_readings WHERE created_date < TIMESTAMP '2025-05-15 00:00:00')
  WHERE rn = 1),
both_sides AS (
  SELECT *, 0 AS from_batch FROM existing
  UNION ALL
  SELECT *, 1 AS from_batch FROM air_readings WHERE created_date >= TIMESTAMP '2025-05-15 00:00:00')
SELECT msr_date, msr_time, msradmcode, msrstename, maxindex, grade, pollutant, nitrogen, ozone,
       carbon, sulfurous, pm10, pm25, created_date
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY msr_date, msrstename
    ORDER BY msr_time DESC, from_batch DESC, created_date DESC, msradmcode DESC NULLS LAST, maxindex DESC NULLS LAST,
             grade DESC NULLS LAST, pollutant DESC NULLS LAST, nitrogen DESC NULLS LAST, ozone DESC NULLS LAST,
             carbon DESC NULLS LAST, sulfurous DESC NULLS LAST, pm10 DESC NULLS LAST, pm25 DESC NULLS LAST) AS rn
  FROM both_sides)
WHERE rn = 1
