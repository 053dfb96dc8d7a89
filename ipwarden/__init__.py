"""ipwarden: threat detection over network logs on Apache Spark.

The same DataFrame rules run over historical tables and Structured Streaming
sources: brute-force bursts, known attack signatures and unusually large
transfers, plus the ingestion, alert storage and reporting around them.

Subpackages:

* ``sources``   -- reading tables, decoding broker messages, parsing CSV exports,
                   writing snapshot tables and connector options.
* ``functions`` -- Column-level helpers (time parsing, signature predicates,
                   CSV splitting, percent decoding).
* ``operators`` -- DataFrame -> DataFrame building blocks (rules, alert store,
                   profiles, sketches, campaigns, classifier).
* ``plans``     -- runnable jobs that take ``(spark, data_dir)`` and return the
                   result DataFrame, writing tables where the job keeps state.
* ``streaming`` -- Structured Streaming versions of the detection and ingestion
                   jobs with checkpointed, idempotent sinks.
"""

__version__ = "0.1.0"
