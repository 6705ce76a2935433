"""runscope: Spark-native analytics over the operational records of a data-integration workspace.

The package turns exported run history, activity runs, trigger firings, the artifact
catalog, its change batches and client-side API errors into DataFrames, and offers
DataFrame-to-DataFrame operators that filter, rank, page, measure, trace and clean
them, plus Structured Streaming jobs that keep run state current.

Layout:

* ``runscope.sources``   - reading exported tables, raw list pages and writing tables.
* ``runscope.functions`` - reusable column expressions (JSON access, error rules, time, ordering).
* ``runscope.operators`` - the analytics operators, grouped by area.
* ``runscope.plans``     - request objects (run queries, continuation tokens) and scheduled jobs.
* ``runscope.streaming`` - Structured Streaming jobs over the status change log and catalog changes.
* ``runscope.jobs``      - one ready-made job per query, each taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"
