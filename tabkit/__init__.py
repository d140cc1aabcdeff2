"""tabkit: Spark-native analytics for the forest-cover survey.

The package reads the survey's raw tables (cell observations, batch
manifests, raw batch-file lines and small code lists), cleans them into a
current-cell table, profiles it, splits it reproducibly, builds the model
feature sets, fits multinomial logistic models and evaluates them.

Layout:

* ``sources``   declared schemas, table readers, CSV scans and sinks
* ``functions`` column expressions (hash buckets, dummy groups, features)
* ``operators`` DataFrame-in / DataFrame-out building blocks
* ``plans``     whole queries and jobs over a folder of tables
* ``streaming`` Structured Streaming versions of the ingest and counters
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
