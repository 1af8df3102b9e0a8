-- Per area, weekday (0 = Monday) and hour: readings (one level per area and reading time) and each level's share.
WITH lv AS (
  SELECT area_name, conn_time, area_congest FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY area_name, conn_time
                                 ORDER BY created_date DESC, area_congest ASC) AS rn
    FROM population WHERE area_congest IS NOT NULL)
  WHERE rn = 1)
SELECT area_name, CAST(isodow(conn_time) - 1 AS INT) AS weekday, CAST(hour(conn_time) AS INT) AS hour,
       COUNT(*) AS readings,
       COUNT(CASE WHEN area_congest = '여유' THEN 1 END) / COUNT(*) AS quiet_share,
       COUNT(CASE WHEN area_congest = '보통' THEN 1 END) / COUNT(*) AS normal_share,
       COUNT(CASE WHEN area_congest = '약간 붐빔' THEN 1 END) / COUNT(*) AS busy_share,
       COUNT(CASE WHEN area_congest = '붐빔' THEN 1 END) / COUNT(*) AS crowded_share
FROM lv GROUP BY ALL
