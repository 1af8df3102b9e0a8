-- Crowd readings with their area's district.
SELECT p.conn_time, p.area_name, p.area_code, p.area_congest, p.area_congest_msg, p.area_population_min,
       p.area_population_max, p.male_rate, p.female_rate, p.fcst_yn, p.created_date, a.guname
FROM population p LEFT JOIN area_district a ON p.area_name = a.area_name
