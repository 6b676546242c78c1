"""lessonlens: analytics for an online video-course platform on Apache Spark.

The package turns the platform's raw tables (chapter view logs, the course
catalogue, subtitle files, application logs, view records from a message
topic, subscriber snapshots, free trials, house sales, exam results and gym
competitors) into reports, cleaned tables, streaming aggregates and fitted
models.  Every job is a declarative DataFrame plan so that Catalyst and
adaptive query execution choose the physical strategy.

Layout:

* ``sources``   -- readers for tables, delimited files, text, sockets and
  message topics; writers for tables, quarantines and change logs.
* ``functions`` -- ``Column`` builders (parsing, scoring tiers, hashing).
* ``operators`` -- reusable DataFrame operators (grouping, top-k, pivots,
  statistics, tokenising).
* ``plans``     -- the batch jobs, each a function of DataFrames plus a
  ``*_job(spark, base_dir)`` entry that reads the named tables.
* ``streaming`` -- Structured Streaming jobs with checkpoints.
* ``ml``        -- feature preparation, model fitting and metrics.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "ml"]
