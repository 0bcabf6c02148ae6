"""Small-area indicator analytics on Spark.

Turns person-level scored records, delivered area estimates and boundary
features into the tables behind a regional risk report: equal-interval risk
classes, regional and national summaries, rankings, sex gaps, population
profiles, map layers and data-quality checks.  Every operator takes and
returns Spark DataFrames (or Columns) and runs on the cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
