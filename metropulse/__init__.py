"""City open-data analytics on Spark.

Nested JSON feeds of cultural events, crowd levels and forecasts, air quality,
weather observations and weather warnings become typed tables; load modes
(append, full refresh, distinct merge, keep-latest merge) keep them current in
batch or with Structured Streaming; reports join, pivot and rank them.
"""

__version__ = "0.1.0"
