-- Each district's most recent weather warning bulletin.
SELECT stnid, guname, title, tmfc, created_date
FROM (
  SELECT *, ROW_NUMBER() OVER (
    PARTITION BY guname ORDER BY tmfc DESC, created_date DESC, stnid ASC, title ASC) AS rn
  FROM weather_warnings)
WHERE rn = 1
