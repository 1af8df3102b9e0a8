-- Events running at 2025-05-15 14:00 with what had been observed and loaded about their surroundings by then.
WITH moment AS (SELECT TIMESTAMP '2025-05-15 14:00:00' AS t),
ev AS (
  SELECT DISTINCT title, guname, place, strtdate, end_date FROM cultural_events, moment
  WHERE try_strptime(strtdate, '%Y-%m-%d %H:%M:%S.%g') < t AND try_strptime(end_date, '%Y-%m-%d %H:%M:%S.%g') >= t
    AND title != 'NONE'),
crowd AS (
  SELECT area_name, conn_time, area_congest FROM population, moment WHERE created_date <= t AND conn_time <= t
  QUALIFY ROW_NUMBER() OVER (PARTITION BY area_name ORDER BY conn_time DESC, created_date DESC, area_congest) = 1),
issued AS (SELECT f.* FROM population_forecast f, moment WHERE created_date <= t AND conn_time <= t),
fc AS (
  SELECT area_name, fcst_time, fcst_congest_level FROM issued
  WHERE (area_name, conn_time) IN (SELECT (area_name, MAX(conn_time)) FROM issued GROUP BY area_name)
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY area_name ORDER BY fcst_time DESC NULLS LAST, fcst_congest_level NULLS FIRST) = 1),
air AS (
  SELECT msrstename, msr_date + CAST(msr_time AS TIME) AS air_time, grade FROM air_readings, moment
  WHERE created_date <= t AND msr_date + CAST(msr_time AS TIME) <= t
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY msrstename
    ORDER BY msr_date DESC, msr_time DESC, created_date DESC, msradmcode DESC NULLS LAST, maxindex DESC NULLS LAST,
             grade DESC NULLS LAST) = 1),
obs AS (
  SELECT nx, ny, category, base_date + CAST(base_time AS TIME) AS taken, obsr_value FROM weather_obs, moment
  WHERE created_date <= t AND base_date + CAST(base_time AS TIME) <= t
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY base_date, base_time, category, nx, ny ORDER BY created_date DESC, obsr_value DESC NULLS LAST) = 1),
temp AS (
  SELECT * FROM obs WHERE category = 'T1H' QUALIFY ROW_NUMBER() OVER (PARTITION BY nx, ny ORDER BY taken DESC) = 1),
bulletin AS (
  SELECT guname, title FROM weather_warnings, moment WHERE created_date <= t AND strptime(tmfc, '%Y%m%d%H%M') <= t
  QUALIFY ROW_NUMBER() OVER (PARTITION BY guname ORDER BY tmfc DESC, created_date DESC, stnid, title) = 1)
SELECT ev.*, a.area_name, crowd.conn_time, crowd.area_congest,
       CASE WHEN fc.fcst_time > t THEN fc.fcst_time END AS fcst_time,
       CASE WHEN fc.fcst_time > t THEN fc.fcst_congest_level END AS fcst_congest_level,
       air.air_time, air.grade, temp.taken AS weather_time, temp.obsr_value AS temp, rain.obsr_value AS rn1,
       bulletin.title AS warning_title
FROM ev CROSS JOIN moment
LEFT JOIN area_district a ON a.guname = ev.guname
LEFT JOIN crowd ON crowd.area_name = a.area_name
LEFT JOIN fc ON fc.area_name = a.area_name
LEFT JOIN air ON air.msrstename = ev.guname
LEFT JOIN district_grid g ON g.region = ev.guname
LEFT JOIN temp ON temp.nx = g.nx AND temp.ny = g.ny
LEFT JOIN obs rain ON rain.nx = g.nx AND rain.ny = g.ny AND rain.taken = temp.taken AND rain.category = 'RN1'
LEFT JOIN bulletin ON bulletin.guname = ev.guname
