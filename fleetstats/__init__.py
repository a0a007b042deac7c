"""fleetstats: hard-drive fleet reliability analytics on Spark.

Daily drive snapshots are ingested from quarterly ZIP archives of CSV files
whose headers drift over time, labelled by brand, counted per day, year,
quarter and brand, and published as typed serving tables, JSON records and
chart-ready series. Every operator is a DataFrame function, so one Spark
plan covers a whole job.
"""

__version__ = "0.1.0"
