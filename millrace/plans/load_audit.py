"""What was loaded on an earlier day, told from the stored tables alone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.plans.entrants import FolderLoad
from millrace.plans.sales_jobs import ConsolidationLoad


def loads_on(day: dt.date, sales: ConsolidationLoad, entrants: FolderLoad) -> DataFrame:
    """Central orders and race entrants that were stored on ``day``, one row each.

    Both stores note the time of every load, so only that day's batches are read and
    later loads change nothing. ``origin`` is the seller's site or the entrant's file.
    """
    orders = sales.loaded_on(day).select(
        F.lit("order").alias("kind"), F.col("orderid").alias("id"), F.col("custlname").alias("name"),
        F.col("siteid").cast("string").alias("origin"), "odate", F.col("total_qty").alias("quantity"),
        F.col("ototal").alias("amount"),
    )
    dogs = entrants.loaded_on(day).select(
        F.lit("entrant").alias("kind"), F.col("corgid").alias("id"), F.col("corgname").alias("name"),
        F.col("fromfile").alias("origin"),
    )
    return orders.unionByName(dogs, allowMissingColumns=True)
