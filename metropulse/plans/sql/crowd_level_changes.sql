-- Per area and day: readings, level changes between consecutive readings, and readings at the top level.
WITH lv AS (
  SELECT area_name, conn_time, area_congest FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY area_name, conn_time
                                 ORDER BY created_date DESC, area_congest ASC) AS rn
    FROM population WHERE area_congest IS NOT NULL)
  WHERE rn = 1),
f AS (
  SELECT area_name, CAST(conn_time AS DATE) AS day, area_congest,
         COALESCE(CAST(LAG(area_congest) OVER (PARTITION BY area_name, CAST(conn_time AS DATE) ORDER BY conn_time)
                       <> area_congest AS INT), 0) AS changed
  FROM lv)
SELECT area_name, day, COUNT(*) AS readings, CAST(SUM(changed) AS BIGINT) AS changes,
       COUNT(CASE WHEN area_congest = '붐빔' THEN 1 END) AS crowded_readings
FROM f GROUP BY area_name, day
