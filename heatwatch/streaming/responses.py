"""Tables kept current from responses as they land, each response counted once.

What is known of every response is stored in a table, in folders for ranges of runs, rather than in
streaming state. A micro-batch reads only the folders of its own runs, so neither the memory nor the reading
that it takes grows with all the responses that ever landed. The batch then adds its share to the result. Both
tables are divided by micro-batch and compare only with earlier ones, so a batch that runs again after a failure
replaces its own rows and changes nothing else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from heatwatch.operators import validate as val
from heatwatch.operators.stage import stage_readings
from heatwatch.sources.staging import JSON_OPTIONS, path_exists
from heatwatch.sources.targets import overwrite_partitions
from heatwatch.streaming.sources import run_available

KEY = val.RESPONSE_KEY
RUNS_PER_FOLDER = 100
# Responses without a run have a folder of their own.
NO_RUN = -1
NEWS = "run_id long, location_id long, requested boolean, collected boolean, reason string, run_folder long, batch_id long"


def _known(spark: SparkSession, path: str, batch_id: int, low: int, high: int) -> DataFrame:
    """What batches before ``batch_id`` brought, from the folders ``low`` to ``high`` alone."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], NEWS)
    return spark.read.schema(NEWS).parquet(path).where(F.col("run_folder").between(low, high) & (F.col("batch_id") < batch_id))


def news(landed: DataFrame, known: DataFrame) -> DataFrame:
    """What landed verdicts add to the known ones, one row for each response that has news.

    ``requested`` says that the response is the first for its run and place, ``collected`` that it is the first
    accepted one, and ``reason`` is set for the first rejected one (of several at once, the first by name).
    """
    both = known.select(*KEY, "collected", "reason", F.lit(False).alias("new")).unionByName(
        landed.select(*KEY, (F.col("outcome") == val.ACCEPTED).alias("collected"), "reason", F.lit(True).alias("new")))
    new, rejected = F.col("new"), F.col("reason").isNotNull()
    return both.groupBy(*KEY).agg(
        F.bool_and(new).alias("requested"),
        (F.bool_or(new & F.col("collected")) & ~F.bool_or(~new & F.col("collected"))).alias("collected"),
        F.when(~F.bool_or(~new & rejected), F.min(F.when(new, F.col("reason")))).alias("reason"),
    ).where("requested OR collected OR reason IS NOT NULL")


def add_responses(root: str, share: Callable[[DataFrame, DataFrame], DataFrame], fmt: str = "parquet",
                  columns: tuple[str, ...] = ()):
    """``foreachBatch`` handler that stores the batch's news and adds its share to ``<root>/result``.

    ``share`` gets the verdicts of the batch and its news, and returns rows. It may ask for more ``columns`` of
    the classified responses; they are held while the batch runs.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = F.coalesce(F.floor(F.col("run_id") / RUNS_PER_FOLDER), F.lit(NO_RUN))
        landed = val.classify(batch).select(*KEY, "outcome", "reason", *columns).persist()
        try:
            low, high = landed.agg(F.min(folder), F.max(folder)).first()
            if low is None:
                return
            found = news(landed, _known(spark, f"{root}/responses", batch_id, low, high))
            overwrite_partitions(found.withColumns({"run_folder": folder, "batch_id": F.lit(batch_id)}),
                                 f"{root}/responses", ["run_folder", "batch_id"], sort_by=KEY)
            stored = spark.read.schema(NEWS).parquet(f"{root}/responses").where(
                F.col("run_folder").between(low, high) & (F.col("batch_id") == batch_id))
            overwrite_partitions(share(landed, stored).withColumn("batch_id", F.lit(batch_id)), f"{root}/result", ["batch_id"], fmt)
        finally:
            landed.unpersist()

    return write


def _follow(stream: DataFrame, root: str, handler, timeout: float | None):
    return run_available(stream.writeStream.foreachBatch(handler), f"{root}/_checkpoint", timeout)


def _result(spark: SparkSession, root: str, schema: str) -> DataFrame:
    if not path_exists(spark, f"{root}/result"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/result")


def new_rejects(landed: DataFrame, found: DataFrame) -> DataFrame:
    return found.where("reason IS NOT NULL").groupBy("reason").agg(F.count(F.lit(1)).alias("n"))


def follow_rejects(stream: DataFrame, root: str, timeout: float | None = None):
    """Count rejected responses by reason as they land."""
    return _follow(stream, root, add_responses(root, new_rejects), timeout)


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    """(reason, n) of all responses taken in so far."""
    return _result(spark, root, "reason string, n long").groupBy("reason").agg(F.sum("n").alias("n"))


def new_coverage(landed: DataFrame, found: DataFrame) -> DataFrame:
    return found.groupBy("run_id").agg(F.count_if("requested").alias("requested"), F.count_if("collected").alias("collected"))


def follow_coverage(stream: DataFrame, root: str, timeout: float | None = None):
    """Count requested and collected places of each run as responses land."""
    return _follow(stream, root, add_responses(root, new_coverage), timeout)


def read_coverage(spark: SparkSession, root: str) -> DataFrame:
    """(run_id, requested, collected, missing) by all responses taken in so far."""
    per_run = _result(spark, root, "run_id long, requested long, collected long").groupBy("run_id").agg(
        F.sum("requested").alias("requested"), F.sum("collected").alias("collected"))
    return per_run.withColumn("missing", F.col("requested") - F.col("collected"))


READING_COLUMNS = ("fetched_at", val.PAYLOAD_COL)


def new_readings(locations: DataFrame):
    """The staged readings of responses that weren't accepted before."""
    def share(landed: DataFrame, found: DataFrame) -> DataFrame:
        first = found.where("collected").select(*[F.col(c).alias(f"new_{c}") for c in KEY])
        same = F.col("run_id").eqNullSafe(F.col("new_run_id")) & (F.col("location_id") == F.col("new_location_id"))
        return stage_readings(val.accepted_rows(landed), locations).join(first, same, "left_semi")

    return share


def follow_readings(stream: DataFrame, locations: DataFrame, root: str, timeout: float | None = None):
    """Flatten accepted responses of listed places into JSON Lines files under ``<root>/result`` as they land."""
    listed = stream.join(locations.select("location_id"), "location_id", "left_semi")
    return _follow(listed, root, add_responses(root, new_readings(locations), "json", READING_COLUMNS), timeout)


def read_readings(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All readings staged so far."""
    if not path_exists(spark, f"{root}/result"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).options(**JSON_OPTIONS).json(f"{root}/result").select(*schema.names)
