"""The latest view: the newest whole row of each province."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def newest_first(ts: str = "timestamp", tie: str = "id"):
    """Newest-first order: timestamp descending with nulls last, then tie-break descending."""
    return [F.col(ts).desc_nulls_last(), F.col(tie).desc_nulls_last()]


def latest_per_location(history: DataFrame, key: str = "province", ts: str = "timestamp",
                        tie: str = "id") -> DataFrame:
    """Keep, per exact ``key`` value (null is one value), the newest row.

    ``row_number() == 1`` is planned as a partial top-1 before the shuffle and
    a final top-1 after it, so each map task sends at most one row per key:
    a province holding a third of the history costs no more than any other.
    Applying the view to its own output returns it unchanged.
    """
    w = Window.partitionBy(key).orderBy(*newest_first(ts, tie))
    return (history.withColumn("_latest_rank", F.row_number().over(w))
            .filter(F.col("_latest_rank") == 1).drop("_latest_rank"))
