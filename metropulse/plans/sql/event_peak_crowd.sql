-- Per event: readings in its district while it ran, distinct areas, the peak crowd and its earliest time.
WITH crowd AS (
  SELECT d.*, a.guname FROM (
    SELECT conn_time, area_name, area_code, area_congest, area_congest_msg, area_population_min,
           area_population_max, male_rate, female_rate, fcst_yn, MIN(created_date) AS created_date
    FROM population GROUP BY ALL) d
  JOIN area_district a ON d.area_name = a.area_name),
ev AS (SELECT DISTINCT title, guname, strtdate, end_date FROM cultural_events WHERE title != 'NONE'),
m AS (
  SELECT e.title, e.guname, e.strtdate, e.end_date, c.area_name, c.area_population_max, c.conn_time
  FROM ev e JOIN crowd c
    ON c.guname = e.guname AND strftime(c.conn_time, '%Y-%m-%d') BETWEEN e.strtdate AND e.end_date),
agg AS (
  SELECT title, guname, strtdate, end_date, COUNT(*) AS readings, COUNT(DISTINCT area_name) AS areas,
         MAX(area_population_max) AS peak_population
  FROM m GROUP BY ALL)
SELECT agg.*,
       (SELECT MIN(m.conn_time) FROM m WHERE m.title = agg.title AND m.guname = agg.guname
          AND m.strtdate = agg.strtdate AND m.end_date = agg.end_date
          AND m.area_population_max = agg.peak_population) AS peak_time
FROM agg
