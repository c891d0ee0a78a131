"""A history that keeps one row for each hourly slot and place, whatever is loaded again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from heatwatch.operators.loads import with_history_ids
from heatwatch.operators.ordered import running_aggregates
from heatwatch.schemas import HISTORY
from heatwatch.sources.versions import publish, read_current

SLOT_KEY = ["slot", "location_id"]
# run_id is the run that the row comes from; run_ids has all runs that loaded the place in this slot.
SLOT_HISTORY = T.StructType([
    *HISTORY.fields, T.StructField("run_id", T.LongType()), T.StructField("run_ids", T.ArrayType(T.LongType())),
    T.StructField("location_id", T.LongType()), T.StructField("slot", T.TimestampNTZType())])


def read_slots(spark: SparkSession, path: str) -> DataFrame:
    """The slot history at ``path``; empty before the first load."""
    return read_current(spark, path, SLOT_HISTORY, part="slot")


def load_into_slots(cleaned: DataFrame, path: str) -> None:
    """Load cleaned readings with run_id, slot and location_id; only slots that they name are rewritten.

    The row of the greatest run_id stays for each slot and place, and of the same run the one loaded
    last. A place without a new reading keeps the row that it has.
    """
    history = read_slots(cleaned.sparkSession, path)
    before = history.agg(F.max("id")).first()[0] or 0
    new = with_history_ids(cleaned, start_after=before, tie="location_id", keep=("run_id", *SLOT_KEY))
    new = new.withColumn("run_ids", F.array("run_id"))
    touched = history.join(cleaned.select("slot").distinct(), "slot", "left_semi")
    values = [c for c in SLOT_HISTORY.names if c not in (*SLOT_KEY, "run_ids")]
    merged = new.unionByName(touched).groupBy(*SLOT_KEY).agg(
        F.max_by(F.struct(*values), F.struct("run_id", "id")).alias("row"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("run_ids")))).alias("run_ids"))
    publish(merged.select(*(F.col(f"row.{c}") if c in values else F.col(c) for c in SLOT_HISTORY.names)), path, part="slot")


def load_report(history: DataFrame, runs: DataFrame) -> DataFrame:
    """What each run left in a slot history: (run_id, slot, inserted, replaced, history_rows, kept).

    ``runs`` has run_id and slot. All counts come from the written rows, so lost ones show.
    """
    loads = history.select(F.posexplode("run_ids").alias("nth", "run_id"), (F.size("run_ids") - 1).alias("last"))
    counts = loads.groupBy("run_id").agg(
        F.count_if(F.col("nth") == 0).alias("inserted"), F.count_if(F.col("nth") > 0).alias("replaced"),
        F.count_if(F.col("nth") == F.col("last")).alias("kept"))
    per_run = runs.join(counts, "run_id", "left").fillna(0, ["inserted", "replaced", "kept"])
    total = running_aggregates(per_run, [F.col("run_id").asc()], sums={"history_rows": F.col("inserted")})
    return total.select("run_id", "slot", "inserted", "replaced", F.col("history_rows").cast("long").alias("history_rows"), "kept")
