-- Per district and hour: areas reporting, readings, the largest crowd and areas at the highest level.
WITH crowd AS (
  SELECT d.*, a.guname FROM (
    SELECT conn_time, area_name, area_code, area_congest, area_congest_msg, area_population_min,
           area_population_max, male_rate, female_rate, fcst_yn, MIN(created_date) AS created_date
    FROM population GROUP BY ALL) d
  JOIN area_district a ON d.area_name = a.area_name)
SELECT guname, date_trunc('hour', conn_time) AS hour, COUNT(DISTINCT area_name) AS areas, COUNT(*) AS readings,
       MAX(area_population_max) AS max_population,
       COUNT(DISTINCT CASE WHEN area_congest = '붐빔' THEN area_name END) AS crowded_areas
FROM crowd GROUP BY 1, 2
