-- The address of every request of the poll run at 2025-05-15 20:45; weather is asked for in local time, nine hours ahead.
WITH city AS (
  SELECT 'air' AS feed, '1/25' AS request_key, '/KEY/json/ListAirQualityByDistrictService/1/25/' AS path
  UNION ALL SELECT 'events', '1/1000', '/KEY/json/culturalEventInfo/1/1000'
  UNION ALL SELECT DISTINCT 'population', area_name, '/KEY/json/citydata_ppltn/1/5/' || url_encode(area_name)
  FROM area_district),
weather AS (
  SELECT DISTINCT 'weather' AS feed, concat_ws('/', '20250516', '0545', nx, ny) AS request_key,
         '/getUltraSrtNcst?serviceKey=KEY&numOfRows=1000&pageNo=2&dataType=json&base_date=20250516&base_time=0545&nx='
         || nx || '&ny=' || ny AS path
  FROM district_grid
  UNION ALL SELECT DISTINCT 'warnings', CAST(stn_id AS VARCHAR),
         '/getWthrWrnList?ServiceKey=KEY&stnId=' || stn_id || '&pageNo=1&dataType=json'
  FROM station_district)
SELECT feed, request_key, 'https://city.example.org' || path AS url FROM city
UNION ALL SELECT feed, request_key, 'https://weather.example.org' || path FROM weather
