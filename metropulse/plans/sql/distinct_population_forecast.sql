-- Forecast rows without repeats, keeping the first load time.
SELECT conn_time, area_name, area_code, fcst_yn, fcst_time, fcst_congest_level, min_predict_population,
       max_predict_population, MIN(created_date) AS created_date
FROM population_forecast
GROUP BY ALL
