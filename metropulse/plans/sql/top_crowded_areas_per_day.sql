-- For each day, the ten areas with the largest peak crowd.
WITH peaks AS (
  SELECT CAST(conn_time AS DATE) AS day, area_name, MAX(area_population_max) AS peak_population
  FROM population WHERE area_population_max IS NOT NULL GROUP BY 1, 2)
SELECT day, CAST(rank AS INTEGER) AS rank, area_name, peak_population FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY day ORDER BY peak_population DESC, area_name ASC) AS rank FROM peaks)
WHERE rank <= 10
