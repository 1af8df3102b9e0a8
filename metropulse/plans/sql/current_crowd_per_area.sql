-- The newest crowd reading of each area.
SELECT conn_time, area_name, area_code, area_congest, area_congest_msg, area_population_min,
       area_population_max, male_rate, female_rate, fcst_yn, created_date
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY area_name
    ORDER BY conn_time DESC, created_date DESC, area_congest ASC NULLS FIRST, area_congest_msg ASC NULLS FIRST,
             area_code ASC NULLS FIRST, area_population_min ASC NULLS FIRST, area_population_max ASC NULLS FIRST,
             male_rate ASC NULLS FIRST, female_rate ASC NULLS FIRST, fcst_yn ASC NULLS FIRST) AS rn
  FROM population)
WHERE rn = 1
