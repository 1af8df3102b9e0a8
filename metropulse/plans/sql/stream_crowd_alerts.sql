-- Every unbroken series of readings at the highest crowd level, with the next reading that clears it.
WITH reading AS (
  SELECT area_name, conn_time, area_congest = '붐빔' AS crowded, area_population_max FROM population
  QUALIFY ROW_NUMBER() OVER (
    PARTITION BY area_name, conn_time
    ORDER BY created_date DESC, area_congest, area_population_max DESC NULLS LAST) = 1),
numbered AS (
  SELECT *, LEAD(conn_time) OVER w AS next_time, COUNT(*) FILTER (NOT crowded) OVER w AS calm_before
  FROM reading WINDOW w AS (PARTITION BY area_name ORDER BY conn_time))
SELECT area_name, MIN(conn_time) AS started, ARG_MAX_NULL(next_time, conn_time) AS cleared,
       COUNT(*) AS readings, MAX(area_population_max) AS peak_population
FROM numbered WHERE crowded GROUP BY area_name, calm_before
