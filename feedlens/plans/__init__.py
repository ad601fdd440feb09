"""Runnable jobs: each reads the tables of one folder and runs a query or a job with sinks.

Every function takes ``(spark, data_dir, ...)``; ``data_dir`` holds
``feed_actions``, ``message_actions``, ``slice_history`` and ``alert_rules`` as
Parquet. Jobs that write tables put them under ``warehouse`` (by default a
folder derived from ``spark.checkpoint.dir`` and the input folder) and return
what they wrote, read back.
"""
