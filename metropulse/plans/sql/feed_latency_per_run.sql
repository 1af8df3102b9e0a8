-- Per feed and poll run: responses and the fetch delay from run start, in seconds.
WITH d AS (
  SELECT feed, run_time, (epoch_us(fetched_at) - epoch_us(run_time)) / 1000000.0 AS d FROM feed_responses)
SELECT feed, run_time, COUNT(*) AS responses, MIN(d) AS min_delay_s, AVG(d) AS avg_delay_s, MAX(d) AS max_delay_s,
       COUNT(CASE WHEN d > 300 THEN 1 END) AS late
FROM d GROUP BY feed, run_time
