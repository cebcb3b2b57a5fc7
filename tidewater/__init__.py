"""tidewater: event-stream and changing-table analytics on Apache Spark.

The package is organised by role:

* ``sources``   - readers for topic dumps, text logs, CSV, JSON, JDBC and HTTP.
* ``functions`` - column-level helpers (JSON fields, time conversion, labels).
* ``operators`` - DataFrame -> DataFrame building blocks: skew-safe running
  aggregates, sequence patterns, changelog encoding, CDC decoding, joins,
  top-N and windows.
* ``sinks``     - keyed (upsert) tables, topic dumps, rolled text files.
* ``streaming`` - Structured Streaming forms of the jobs (file replay,
  watermarks, resumable aggregates, state inspection).
* ``plans``     - the jobs themselves: one function per job taking
  ``(spark, tables_dir)`` and returning a DataFrame.
"""

__version__ = "0.1.0"
