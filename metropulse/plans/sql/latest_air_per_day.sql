-- Each district's last air reading of each day.
SELECT msr_date, msr_time, msradmcode, msrstename, maxindex, grade, pollutant, nitrogen, ozone,
       carbon, sulfurous, pm10, pm25, created_date
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY msr_date, msrstename
    ORDER BY msr_time DESC, created_date DESC, msradmcode DESC NULLS LAST, maxindex DESC NULLS LAST,
             grade DESC NULLS LAST, pollutant DESC NULLS LAST, nitrogen DESC NULLS LAST, ozone DESC NULLS LAST,
             carbon DESC NULLS LAST, sulfurous DESC NULLS LAST, pm10 DESC NULLS LAST, pm25 DESC NULLS LAST) AS rn
  FROM air_readings)
WHERE rn = 1
