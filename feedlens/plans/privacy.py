"""Requests of users about their own data."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from feedlens.plans import inputs
from feedlens.sources import erasure


def user_erasure_job(spark: SparkSession, data_dir: str, user_ids: Iterable[int] = (1000042, 1000007),
                     warehouse: str | None = None) -> DataFrame:
    """Remove accounts from both stored logs and report for each date what was removed.

    The logs are stored by date first where that hasn't been done; the files in ``data_dir`` stay as they are.
    """
    wh = inputs.warehouse_of(spark, data_dir, warehouse)
    stored = {name: f"{wh}/stored_logs/{name}" for name in (inputs.FEED, inputs.MESSAGES)}
    for log, path in zip(inputs.logs(spark, data_dir), stored.values()):
        if not erasure.is_complete(spark, path):
            erasure.store_log(log, path)
    return erasure.erase_accounts(spark, stored, user_ids, f"{wh}/erasures")
