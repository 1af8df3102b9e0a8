-- Events running at 2025-05-15 02:00: started before it and not yet ended.
WITH parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(strtdate, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d')
         THEN try_strptime(strtdate, '%Y-%m-%d %H:%M:%S.%f') END AS t_start,
    CASE WHEN regexp_full_match(end_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\.\d')
         THEN try_strptime(end_date, '%Y-%m-%d %H:%M:%S.%f') END AS t_end
  FROM cultural_events)
SELECT codename, guname, title, date, place, org_name, use_trgt, use_fee, player, program, etc_desc, org_link,
       main_img, rgstdate, ticket, strtdate, end_date, themecode, lot, lat, is_free, hmpg_addr, created_date
FROM parsed
WHERE t_start < TIMESTAMP '2025-05-15 02:00:00' AND t_end >= TIMESTAMP '2025-05-15 02:00:00'
