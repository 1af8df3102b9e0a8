-- Each area's newest forecast issue, one row per target hour.
WITH d AS (
  SELECT conn_time, area_name, area_code, fcst_yn, fcst_time, fcst_congest_level, min_predict_population,
         max_predict_population, MIN(created_date) AS created_date
  FROM population_forecast GROUP BY ALL),
newest AS (SELECT area_name, MAX(conn_time) AS conn_time FROM population_forecast GROUP BY area_name)
SELECT d.* FROM d JOIN newest n ON d.area_name = n.area_name AND d.conn_time = n.conn_time
