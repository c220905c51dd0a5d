"""Trip and weather analytics on Spark.

Monthly taxi trip files and hourly weather snapshots are cleaned into a trip
fact table and a weather dimension, joined by pickup hour and weekday, and
summarised into marts and reports. Every transformation is a function from
DataFrame to DataFrame built from Spark's own expressions, so Catalyst plans
the scans, joins and aggregations.
"""

__version__ = "0.1.0"
