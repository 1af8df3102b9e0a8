-- Per event, the crowd of its district while it ran, against the mean of the other readings of the same area, weekday and hour.
WITH crowd AS (
  SELECT d.area_name, d.conn_time, d.area_population_max AS people, a.guname,
         dayofweek(d.conn_time) AS dow, hour(d.conn_time) AS h
  FROM (SELECT * EXCLUDE (created_date), MIN(created_date) AS created_date FROM population GROUP BY ALL) d
  JOIN area_district a ON d.area_name = a.area_name
  WHERE d.area_population_max IS NOT NULL),
ev AS (SELECT DISTINCT title, guname, strtdate, end_date FROM cultural_events WHERE title != 'NONE'),
own AS (
  SELECT e.title, e.guname, e.strtdate, e.end_date, c.area_name, c.dow, c.h, COUNT(*) AS n, SUM(people) AS people
  FROM ev e JOIN crowd c
    ON c.guname = e.guname AND strftime(c.conn_time, '%Y-%m-%d') BETWEEN e.strtdate AND e.end_date
  GROUP BY ALL),
slot AS (SELECT area_name, dow, h, COUNT(*) AS n, SUM(people) AS people FROM crowd GROUP BY ALL),
compared AS (
  SELECT o.title, o.guname, o.strtdate, o.end_date, CAST(SUM(o.n) AS BIGINT) AS readings,
         SUM(o.people) / SUM(o.n) AS mean_crowd,
         CAST(SUM(CAST(o.n * ((s.people - o.people) / (s.n - o.n)) AS DECIMAL(38, 10))) AS DOUBLE) / SUM(o.n) AS usual_crowd
  FROM own o JOIN slot s USING (area_name, dow, h) WHERE s.n > o.n GROUP BY ALL)
SELECT *, CASE WHEN usual_crowd != 0 THEN mean_crowd / usual_crowd END AS uplift FROM compared
