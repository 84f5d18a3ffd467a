"""Erasing buyers from every layer."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeqa.broadcasting import broadcast_if_small
from lakeqa.plans.refresh import LakePaths, full_refresh, read_silver
from lakeqa.sources.bronze import purge, take_out
from lakeqa.sources.versioned import expire
from lakeqa.workspace import shared_root

log = logging.getLogger(__name__)


def erase_users(spark: SparkSession, paths: LakePaths, users: DataFrame) -> DataFrame:
    """Erase all rows of ``users (user_id)``; returns ``category, rows_erased, total_sales``.

    Their rows leave Bronze, then Silver, Gold and the index are rebuilt from what is left, and
    last every older copy goes. Stopped at any point, no other row is lost and a further run
    finishes the work. User ids match exactly; rows without one stay. The result has a row for
    each category that Silver held before, with its new total, null if the category is gone.
    Older copies written by other runs are not deleted here but named in the log.
    """
    shared_root(spark)
    wanted = broadcast_if_small(users.select("user_id").where("user_id is not null").distinct().withColumn("erased", F.lit(True)))
    before = read_silver(spark, paths).select("user_id", "category").join(wanted, "user_id", "left")
    report = before.groupBy("category").agg(F.count("erased").alias("rows_erased")).checkpoint()
    take_out(spark, paths.bronze, users)
    gold = full_refresh(spark, paths)
    left = purge(spark, paths.bronze)
    for root in (paths.silver, paths.gold, paths.index):
        left += expire(spark, root, keep=1)
    if left:
        log.warning("delete these to complete the erasure: %s", ", ".join(left))
    return report.join(gold.select("category", "total_sales"), "category", "left")
