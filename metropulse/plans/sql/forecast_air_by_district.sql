-- Crowd forecasts paired with the daily air reading of the same date and hour in their own district.
WITH daily AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY msr_date, msrstename ORDER BY msr_time DESC, created_date DESC, msradmcode DESC NULLS LAST, maxindex DESC NULLS LAST, grade DESC NULLS LAST, pollutant DESC NULLS LAST, nitrogen DESC NULLS LAST, ozone DESC NULLS LAST, carbon DESC NULLS LAST, sulfurous DESC NULLS LAST, pm10 DESC NULLS LAST, pm25 DESC NULLS LAST) AS rn FROM air_readings) WHERE rn = 1)
SELECT f.area_name, a.msrstename, f.fcst_yn, strftime(f.fcst_time, '%Y-%m-%d') AS predict_date,
       strftime(f.fcst_time, '%H:%M:%S') AS predict_time, f.fcst_congest_level,
       a.maxindex, a.grade, a.ozone, a.pm10, a.pm25
FROM population_forecast f
JOIN area_district d ON f.area_name = d.area_name
JOIN daily a ON CAST(f.fcst_time AS DATE) = a.msr_date AND strftime(f.fcst_time, '%H:%M:%S') = a.msr_time
            AND a.msrstename = d.guname
WHERE f.fcst_time IS NOT NULL
