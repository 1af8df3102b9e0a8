-- Per crowd area: stored rows, distinct readings, distinct rows and the repeat counts.
WITH r AS (SELECT area_name, COUNT(*) AS rows FROM population GROUP BY 1),
dr AS (SELECT area_name, COUNT(*) AS distinct_readings FROM (
         SELECT DISTINCT conn_time, area_name, area_code, area_congest, area_congest_msg, area_population_min,
                area_population_max, male_rate, female_rate, fcst_yn FROM population) GROUP BY 1),
dw AS (SELECT area_name, COUNT(*) AS distinct_rows FROM (SELECT DISTINCT * FROM population) GROUP BY 1)
SELECT r.area_name, r.rows, dr.distinct_readings, dw.distinct_rows,
       r.rows - dr.distinct_readings AS reloaded, r.rows - dw.distinct_rows AS exact_repeats
FROM r JOIN dr USING (area_name) JOIN dw USING (area_name)
