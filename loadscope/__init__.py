"""Metered-energy analytics on Spark.

Hourly meter readings become daily load curves that are clustered into typical
shapes, enriched with weather, demographics and parcel data (including a
distributed point-in-polygon join), and used to train one classifier and one
96-hour forecaster per postal area. Every result is a DataFrame.

Subpackages:

* ``sources``   - declared-schema readers and file sinks (Parquet, CSV, GeoJSON)
* ``functions`` - column expressions: time parsing, map projections, geometry tests
* ``operators`` - DataFrame-to-DataFrame building blocks
* ``plans``     - end-to-end jobs that read a folder of tables and return results
* ``streaming`` - incremental ingestion of late and corrected readings
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
