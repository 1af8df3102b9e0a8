-- Per district and day: distinct readings, stations, the worst grade and the reading times with a bad grade.
WITH r AS (SELECT DISTINCT TRIM(msrstename) AS msrstename, msr_date, msr_time, msradmcode, grade FROM air_readings)
SELECT msrstename, msr_date, COUNT(*) AS readings, COUNT(DISTINCT msradmcode) AS stations,
       CASE MAX(CASE grade WHEN '좋음' THEN 1 WHEN '보통' THEN 2 WHEN '나쁨' THEN 3 WHEN '매우나쁨' THEN 4 END)
         WHEN 1 THEN '좋음' WHEN 2 THEN '보통' WHEN 3 THEN '나쁨' WHEN 4 THEN '매우나쁨' END AS worst_grade,
       COUNT(DISTINCT CASE WHEN grade IN ('나쁨', '매우나쁨') THEN msr_time END) AS bad_hours
FROM r GROUP BY msrstename, msr_date
