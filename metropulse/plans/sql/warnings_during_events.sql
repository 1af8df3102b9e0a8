-- Weather warnings issued for an event's district from its start to the end of its last day.
WITH ev AS (
  SELECT DISTINCT title, guname, strtdate, end_date,
         try_strptime(strtdate, '%Y-%m-%d %H:%M:%S.%f') AS t_start, try_strptime(end_date, '%Y-%m-%d %H:%M:%S.%f') AS t_end
  FROM cultural_events
  WHERE title != 'NONE'
    AND regexp_full_match(strtdate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d')
    AND regexp_full_match(end_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d')),
wn AS (
  SELECT DISTINCT stnid, guname, title, tmfc, try_strptime(tmfc, '%Y%m%d%H%M') AS issued
  FROM weather_warnings WHERE regexp_full_match(tmfc, '\d{12}'))
SELECT DISTINCT e.title, e.guname, e.strtdate, e.end_date, w.stnid, w.title AS warning_title, w.tmfc
FROM ev e JOIN wn w ON e.guname = w.guname AND e.t_start <= w.issued AND w.issued < e.t_end + INTERVAL 1 DAY
WHERE e.t_start IS NOT NULL AND e.t_end IS NOT NULL AND w.issued IS NOT NULL
