-- A district's events, each paired with every stored day of its air quality.
WITH daily AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY msr_date, msrstename ORDER BY msr_time DESC, created_date DESC, msradmcode DESC NULLS LAST, maxindex DESC NULLS LAST, grade DESC NULLS LAST, pollutant DESC NULLS LAST, nitrogen DESC NULLS LAST, ozone DESC NULLS LAST, carbon DESC NULLS LAST, sulfurous DESC NULLS LAST, pm10 DESC NULLS LAST, pm25 DESC NULLS LAST) AS rn FROM air_readings) WHERE rn = 1)
SELECT e.codename, e.guname, e.title, e.date, e.place, e.org_name, e.use_trgt, e.use_fee, e.player, e.program, e.etc_desc, e.org_link, e.main_img, e.rgstdate, e.ticket, e.strtdate, e.end_date, e.themecode, e.lot, e.lat, e.is_free, e.hmpg_addr, e.created_date, a.msr_date, a.msr_time, a.msradmcode, a.maxindex, a.grade, a.pollutant, a.nitrogen, a.ozone, a.carbon, a.sulfurous, a.pm10, a.pm25
FROM cultural_events e JOIN daily a ON e.guname = a.msrstename
WHERE e.guname = '가람구'
