-- Per event running at 2025-05-15 02:00: forecast areas in its district and the largest forecast crowd
-- among each area's latest issue at or before then, with the area and target hour of that peak.
WITH parsed AS (
  SELECT title, guname, strtdate, end_date,
    CASE WHEN regexp_full_match(strtdate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d')
         THEN try_strptime(strtdate, '%Y-%m-%d %H:%M:%S.%f') END AS t_start,
    CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d')
         THEN try_strptime(end_date, '%Y-%m-%d %H:%M:%S.%f') END AS t_end
  FROM cultural_events),
running AS (
  SELECT DISTINCT title, guname, strtdate, end_date FROM parsed
  WHERE t_start < TIMESTAMP '2025-05-15 02:00:00' AND t_end >= TIMESTAMP '2025-05-15 02:00:00' AND title <> 'NONE'),
issued AS (
  SELECT area_name, conn_time, fcst_yn, fcst_time, max_predict_population FROM population_forecast
  WHERE conn_time <= TIMESTAMP '2025-05-15 02:00:00'),
targets AS (
  SELECT i.*, a.guname FROM issued i
  JOIN (SELECT area_name, MAX(conn_time) AS conn_time FROM issued GROUP BY area_name) l USING (area_name, conn_time)
  JOIN area_district a USING (area_name)
  WHERE fcst_yn = 'Y' AND fcst_time IS NOT NULL),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY guname ORDER BY max_predict_population DESC NULLS LAST, fcst_time,
                                                          area_name) AS rn
  FROM targets),
peaks AS (
  SELECT t.guname, COUNT(DISTINCT t.area_name) AS areas, MAX(t.max_predict_population) AS peak_population,
         MIN(CASE WHEN r.rn = 1 THEN r.area_name END) AS top_area, MIN(CASE WHEN r.rn = 1 THEN r.fcst_time END) AS top_time
  FROM targets t JOIN ranked r ON r.guname = t.guname AND r.rn = 1 GROUP BY t.guname)
SELECT e.title, e.guname, e.strtdate, e.end_date, COALESCE(p.areas, 0) AS areas, p.peak_population,
       CASE WHEN p.peak_population IS NOT NULL THEN p.top_area END AS peak_area,
       CASE WHEN p.peak_population IS NOT NULL THEN p.top_time END AS peak_time
FROM running e LEFT JOIN peaks p USING (guname)
