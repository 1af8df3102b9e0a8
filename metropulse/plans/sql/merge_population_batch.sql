-- Distinct readings loaded before 2025-05-15 merged with the later loads, keeping first load times.
WITH existing AS (
  SELECT conn_time, area_name, area_code, area_congest, area_congest_msg, area_population_min,
         area_population_max, male_rate, female_rate, fcst_yn, MIN(created_date) AS created_date
  FROM population WHERE created_date < TIMESTAMP '2025-05-15 00:00:00' GROUP BY ALL),
both_sides AS (
  SELECT * FROM existing
  UNION ALL
  SELECT * FROM population WHERE created_date >= TIMESTAMP '2025-05-15 00:00:00')
SELECT conn_time, area_name, area_code, area_congest, area_congest_msg, area_population_min,
       area_population_max, male_rate, female_rate, fcst_yn, MIN(created_date) AS created_date
FROM both_sides GROUP BY ALL
