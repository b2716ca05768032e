"""Order analytics on Spark: raw marketplace exports to bronze, silver and gold tables and reports.

The package is a set of composable ``DataFrame -> DataFrame`` transformations over built-in
Spark functions, with I/O kept at the edges (``orderlake.sources``), whole-pipeline runs in
``orderlake.plans``, Structured Streaming jobs in ``orderlake.streaming`` and one entry point
per job, taking ``(spark, source_dir)``, in ``orderlake.jobs``.
"""

__version__ = "0.1.0"
