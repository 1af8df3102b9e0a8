"""Session views: SQL over the registered tables, and staged results."""

from metropulse import jobs
from metropulse.sources.tables import register_views
from tests.compare import bag


def test_sql_over_registered_views_matches_the_job(spark, sf0001):
    assert "weather_obs" in register_views(spark, sf0001)
    got = spark.sql(
        """SELECT base_date, base_time, region,
                  MAX(CASE WHEN category = 'T1H' THEN obsr_value END) AS t1h,
                  MAX(CASE WHEN category = 'RN1' THEN obsr_value END) AS rn1,
                  MAX(CASE WHEN category = 'REH' THEN obsr_value END) AS reh
           FROM weather_obs JOIN district_grid USING (nx, ny)
           GROUP BY base_date, base_time, region"""
    )
    assert bag(got.collect()) == bag(jobs.district_weather(spark, sf0001).collect())
