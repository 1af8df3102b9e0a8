-- Each distinct crowd reading with the temperature at its district's cell in the same hour.
WITH crowd AS (
  SELECT d.*, a.guname FROM (
    SELECT conn_time, area_name, area_code, area_congest, area_congest_msg, area_population_min,
           area_population_max, male_rate, female_rate, fcst_yn, MIN(created_date) AS created_date
    FROM population GROUP BY ALL) d
  JOIN area_district a ON d.area_name = a.area_name),
obs AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY base_date, base_time, category, nx, ny ORDER BY created_date DESC, obsr_value DESC NULLS LAST) AS rn
    FROM weather_obs) WHERE rn = 1 AND category = 'T1H')
SELECT c.area_name, c.conn_time, c.guname, c.area_congest, c.area_population_max, o.obsr_value AS temp
FROM crowd c
LEFT JOIN district_grid g ON c.guname = g.region
LEFT JOIN obs o ON o.nx = g.nx AND o.ny = g.ny AND o.base_date = CAST(c.conn_time AS DATE)
               AND o.base_time = strftime(c.conn_time, '%H:00:00')
