"""Joins within the cells of a partitioned space.

Every row lives in one cell. It also visits the other cells that may hold a partner of
it. A cell's rows are dealt into blocks of bounded size and every two blocks meet in one
task, so a crowded cell is spread over many tasks and none holds more than two blocks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MEETING = ["cell", "low", "high"]


def with_meetings(rows: DataFrame, key: str, block_rows: int) -> DataFrame:
    """Repeat each row for every meeting of its block, and say which of the two blocks is its own.

    ``rows`` has ``cell``, ``visitor`` and the column ``key`` that deals them into blocks. The
    result also has ``low`` and ``high``, the blocks that meet, and ``own``. Residents meet
    each other and all visitors, and visitors meet residents only. Where ``low`` equals ``high``,
    one block of residents is compared with itself.
    """
    count = {name: F.ceil(F.count_if(condition) / F.lit(block_rows)).cast("long").alias(name)
             for name, condition in (("resident_blocks", ~F.col("visitor")), ("visitor_blocks", F.col("visitor")))}
    blocks = rows.groupBy("cell").agg(*count.values()).where("resident_blocks > 0")
    placed = rows.join(blocks, "cell").withColumn("own", F.when(
        F.col("visitor"), F.col("resident_blocks") + F.pmod(F.xxhash64(key), "visitor_blocks")).otherwise(
        F.pmod(F.xxhash64(key), "resident_blocks")))
    last = F.col("resident_blocks") - 1 + F.when(F.col("visitor"), 0).otherwise(F.col("visitor_blocks"))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), last)))
    return met.select(*rows.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own")
