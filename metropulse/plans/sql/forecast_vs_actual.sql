-- How often forecasts named the level observed in their target hour, per area and horizon.
WITH f AS (
  SELECT conn_time, area_name, area_code, fcst_yn, fcst_time, fcst_congest_level, min_predict_population,
         max_predict_population, MIN(created_date) AS created_date
  FROM population_forecast GROUP BY ALL),
fy AS (SELECT * FROM f WHERE fcst_yn = 'Y' AND fcst_time IS NOT NULL AND fcst_congest_level IS NOT NULL),
actual AS (
  SELECT area_name, fcst_time, area_congest FROM (
    SELECT t.area_name, t.fcst_time, p.area_congest, ROW_NUMBER() OVER (
      PARTITION BY t.area_name, t.fcst_time ORDER BY p.conn_time ASC, p.created_date DESC, p.area_congest ASC) AS rn
    FROM (SELECT DISTINCT area_name, fcst_time FROM fy) t
    JOIN population p ON p.area_name = t.area_name AND p.conn_time >= t.fcst_time
                     AND p.conn_time < t.fcst_time + INTERVAL 1 HOUR AND p.area_congest IS NOT NULL)
  WHERE rn = 1)
SELECT fy.area_name,
       CAST(floor(epoch(fy.fcst_time - date_trunc('hour', fy.conn_time)) / 3600) AS INTEGER) AS horizon,
       COUNT(*) AS forecasts,
       COUNT(*) FILTER (WHERE fy.fcst_congest_level = a.area_congest) AS hits,
       COUNT(*) FILTER (WHERE fy.fcst_congest_level = a.area_congest) / COUNT(*) AS hit_rate
FROM fy JOIN actual a ON fy.area_name = a.area_name AND fy.fcst_time = a.fcst_time
GROUP BY 1, 2
