-- Per district and day with a warning bulletin or an air reading: distinct bulletins issued that day, the worst
-- air grade and the reading times with a bad grade (both null without air readings).
WITH w AS (
  SELECT guname, day, COUNT(*) AS warnings FROM (
    SELECT DISTINCT guname, stnid, title, tmfc,
           CAST(CASE WHEN regexp_full_match(tmfc, '\d{12}') THEN try_strptime(tmfc, '%Y%m%d%H%M') END AS DATE) AS day
    FROM weather_warnings)
  WHERE day IS NOT NULL GROUP BY guname, day),
r AS (SELECT DISTINCT TRIM(msrstename) AS msrstename, msr_date, msr_time, msradmcode, grade FROM air_readings),
a AS (
  SELECT msrstename AS guname, msr_date AS day,
         CASE MAX(CASE grade WHEN '좋음' THEN 1 WHEN '보통' THEN 2 WHEN '나쁨' THEN 3 WHEN '매우나쁨' THEN 4 END)
           WHEN 1 THEN '좋음' WHEN 2 THEN '보통' WHEN 3 THEN '나쁨' WHEN 4 THEN '매우나쁨' END AS worst_grade,
         COUNT(DISTINCT CASE WHEN grade IN ('나쁨', '매우나쁨') THEN msr_time END) AS bad_hours
  FROM r GROUP BY msrstename, msr_date)
SELECT COALESCE(w.guname, a.guname) AS guname, COALESCE(w.day, a.day) AS day, COALESCE(w.warnings, 0) AS warnings,
       a.worst_grade, a.bad_hours
FROM w FULL OUTER JOIN a ON w.guname = a.guname AND w.day = a.day
