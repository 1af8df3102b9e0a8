-- Crowd readings without repeats, keeping the first load time.
SELECT conn_time, area_name, area_code, area_congest, area_congest_msg, area_population_min,
       area_population_max, male_rate, female_rate, fcst_yn, MIN(created_date) AS created_date
FROM population
GROUP BY ALL
