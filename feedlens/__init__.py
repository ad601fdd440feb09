"""feedlens: product analytics for feed and messenger event logs on Spark.

The package is a set of DataFrame-to-DataFrame operators (``feedlens.operators``),
readers and table sinks (``feedlens.sources``), column helpers
(``feedlens.functions``), runnable jobs that read a folder of tables
(``feedlens.plans``) and Structured Streaming jobs (``feedlens.streaming``).
"""

__version__ = "0.1.0"
