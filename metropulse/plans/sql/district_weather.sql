-- Hourly weather per district, wide form.
SELECT o.base_date, o.base_time, g.region,
       MAX(CASE WHEN o.category = 'T1H' THEN o.obsr_value END) AS t1h,
       MAX(CASE WHEN o.category = 'RN1' THEN o.obsr_value END) AS rn1,
       MAX(CASE WHEN o.category = 'REH' THEN o.obsr_value END) AS reh
FROM weather_obs o JOIN district_grid g ON o.nx = g.nx AND o.ny = g.ny
GROUP BY o.base_date, o.base_time, g.region
