-- Per area and horizon: mean difference between the middle of a forecast's range and that of the first reading
-- in its target hour.
WITH forecasts AS (
  SELECT DISTINCT conn_time, area_name, area_code, fcst_time, fcst_congest_level, min_predict_population AS lo,
                  max_predict_population AS hi
  FROM population_forecast WHERE fcst_yn = 'Y' AND fcst_time IS NOT NULL AND lo IS NOT NULL AND hi IS NOT NULL),
observed AS (
  SELECT t.area_name, t.fcst_time, (p.area_population_min + p.area_population_max) / 2.0 AS crowd
  FROM (SELECT DISTINCT area_name, fcst_time FROM forecasts) t
  JOIN population p ON p.area_name = t.area_name AND p.conn_time >= t.fcst_time
       AND p.conn_time < t.fcst_time + INTERVAL 1 HOUR
  WHERE p.area_population_min IS NOT NULL AND p.area_population_max IS NOT NULL
  QUALIFY ROW_NUMBER() OVER (PARTITION BY t.area_name, t.fcst_time ORDER BY p.conn_time, p.created_date DESC,
                                      p.area_population_min, p.area_population_max) = 1)
SELECT area_name, CAST(floor(epoch(fcst_time - date_trunc('hour', conn_time)) / 3600) AS INTEGER) AS horizon,
       COUNT(*) AS forecasts, AVG((lo + hi) / 2.0 - crowd) AS mean_error
FROM forecasts JOIN observed USING (area_name, fcst_time) GROUP BY ALL
