-- Per district and day: the last air reading and the day's highest T1H, RN1, REH at the district's cell.
WITH daily AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY msr_date, msrstename
      ORDER BY msr_time DESC, created_date DESC, msradmcode DESC NULLS LAST, maxindex DESC NULLS LAST,
               grade DESC NULLS LAST, pollutant DESC NULLS LAST, nitrogen DESC NULLS LAST, ozone DESC NULLS LAST,
               carbon DESC NULLS LAST, sulfurous DESC NULLS LAST, pm10 DESC NULLS LAST, pm25 DESC NULLS LAST) AS rn
    FROM air_readings) WHERE rn = 1),
obs AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY base_date, base_time, category, nx, ny ORDER BY created_date DESC, obsr_value DESC NULLS LAST) AS rn
    FROM weather_obs) WHERE rn = 1)
SELECT a.msrstename AS guname, a.msr_date AS day, a.grade, a.maxindex, a.pm10, a.pm25,
       (SELECT MAX(o.obsr_value) FROM obs o WHERE o.nx = g.nx AND o.ny = g.ny AND o.base_date = a.msr_date AND o.category = 'T1H') AS t1h_max,
       (SELECT MAX(o.obsr_value) FROM obs o WHERE o.nx = g.nx AND o.ny = g.ny AND o.base_date = a.msr_date AND o.category = 'RN1') AS rn1_max,
       (SELECT MAX(o.obsr_value) FROM obs o WHERE o.nx = g.nx AND o.ny = g.ny AND o.base_date = a.msr_date AND o.category = 'REH') AS reh_max
FROM daily a JOIN district_grid g ON a.msrstename = g.region
