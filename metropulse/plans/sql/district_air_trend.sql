-- Per district and Monday-start week: mean PM10 and PM2.5 of each day's last reading, and the change from the
-- district's previous week with data. Values that are not plain decimal text count as missing.
WITH daily AS (
  SELECT msr_date, msrstename, pm10, pm25 FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY msr_date, msrstename
      ORDER BY msr_time DESC, created_date DESC, msradmcode DESC NULLS LAST, maxindex DESC NULLS LAST,
               grade DESC NULLS LAST, pollutant DESC NULLS LAST, nitrogen DESC NULLS LAST, ozone DESC NULLS LAST,
               carbon DESC NULLS LAST, sulfurous DESC NULLS LAST, pm10 DESC NULLS LAST, pm25 DESC NULLS LAST) AS rn
    FROM (SELECT * REPLACE (TRIM(msrstename) AS msrstename) FROM air_readings))
  WHERE rn = 1),
num AS (
  SELECT msrstename, CAST(date_trunc('week', msr_date) AS DATE) AS week,
         CASE WHEN regexp_full_match(pm10, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(pm10 AS DOUBLE) END AS pm10,
         CASE WHEN regexp_full_match(pm25, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN CAST(pm25 AS DOUBLE) END AS pm25
  FROM daily),
weekly AS (
  SELECT msrstename, week, COUNT(*) AS days, AVG(pm10) AS pm10_mean, AVG(pm25) AS pm25_mean
  FROM num GROUP BY msrstename, week)
SELECT msrstename, week, days, pm10_mean, pm25_mean,
       pm10_mean - LAG(pm10_mean) OVER (PARTITION BY msrstename ORDER BY week) AS pm10_change,
       pm25_mean - LAG(pm25_mean) OVER (PARTITION BY msrstename ORDER BY week) AS pm25_change
FROM weekly
