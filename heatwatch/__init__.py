"""Weather-observation analytics on Apache Spark.

The package turns hourly weather-service polling into an observation history
and answers dashboard questions about it:

* ``sources``   - table readers, JSON staging, JDBC, and the HTTP extract job.
* ``functions`` - Column -> Column building blocks (rounding, trimming, heat
  levels, colour ramp, display text).
* ``operators`` - DataFrame -> DataFrame steps (validation, flattening,
  cleaning, latest view, KPIs, audits, loads, ordered scans).
* ``plans``     - named end-to-end jobs taking ``(spark, data_dir)``.
* ``streaming`` - Structured Streaming versions of the ETL and the live views.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
