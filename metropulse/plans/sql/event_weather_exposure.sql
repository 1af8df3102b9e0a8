-- Per event: hours and days from its start date to its end date with rain (RN1 above zero, latest loaded version)
-- at its district's grid cell, and the largest hourly rainfall.
WITH latest AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY base_date, base_time, category, nx, ny
                                 ORDER BY created_date DESC, obsr_value DESC NULLS LAST) AS rn
    FROM weather_obs WHERE category = 'RN1')
  WHERE rn = 1 AND obsr_value > 0),
rain AS (SELECT nx, ny, base_date AS day, COUNT(DISTINCT base_time) AS hours, MAX(obsr_value) AS peak
         FROM latest GROUP BY nx, ny, base_date),
ev AS (
  SELECT DISTINCT title, guname, strtdate, end_date,
    CAST(CASE WHEN regexp_full_match(strtdate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d')
              THEN try_strptime(strtdate, '%Y-%m-%d %H:%M:%S.%f') END AS DATE) AS d_start,
    CAST(CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d')
              THEN try_strptime(end_date, '%Y-%m-%d %H:%M:%S.%f') END AS DATE) AS d_end
  FROM cultural_events WHERE title <> 'NONE'),
exposure AS (
  SELECT e.title, e.guname, e.strtdate, e.end_date, SUM(r.hours) AS rain_hours, COUNT(*) AS rain_days,
         MAX(r.peak) AS max_rn1
  FROM ev e JOIN district_grid g ON g.region = e.guname
  JOIN rain r ON r.nx = g.nx AND r.ny = g.ny AND r.day BETWEEN e.d_start AND e.d_end
  GROUP BY ALL)
SELECT e.title, e.guname, e.strtdate, e.end_date, COALESCE(x.rain_hours, 0) AS rain_hours,
       COALESCE(x.rain_days, 0) AS rain_days, x.max_rn1
FROM ev e LEFT JOIN exposure x USING (title, guname, strtdate, end_date)
WHERE e.d_start IS NOT NULL AND e.d_end IS NOT NULL
