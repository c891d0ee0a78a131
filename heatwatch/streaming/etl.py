"""The hourly ETL as a restartable stream over landed responses.

Every micro-batch is validated, staged, cleaned and loaded in
``foreachBatch``. The history table itself is the de-duplication state:
history, staging and quarantine are partitioned by micro-batch, and history by
ranges of run_id as well. A batch skips the (run_id, location_id) keys that
earlier batches already loaded, for which it opens only the folders of its own
runs, and it replaces only its own partitions. So:

* a copy landing in a later batch adds nothing;
* replaying a micro-batch after a failure rewrites the same partitions with
  the same rows, leaving history unchanged;
* the stream checkpoint resumes after the last committed batch.

The snapshot holds the compact-cleaned rows of the newest run loaded so far
and is never replaced by an older run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from heatwatch.operators import validate as val
from heatwatch.operators.clean import clean_compact, clean_full
from heatwatch.operators.stage import stage_readings
from heatwatch.schemas import FULL_COLUMNS, HISTORY
from heatwatch.sources.staging import path_exists
from heatwatch.sources.targets import overwrite_partitions, overwrite_snapshot
from heatwatch.streaming.sources import run_available

KEY = ["run_id", "location_id"]
# History folders hold this many consecutive run ids each.
RUNS_PER_FOLDER = 100


class EtlTargets:
    """Folder layout of one incremental ETL deployment."""

    def __init__(self, root: str):
        root = root.rstrip("/")
        self.root = root
        self.quarantine = f"{root}/quarantine"
        self.staging = f"{root}/staging"
        self.history = f"{root}/history"
        self.snapshot = f"{root}/snapshot"
        self.snapshot_run = f"{root}/snapshot_run"
        self.snapshot_source = f"{root}/snapshot_source"
        self.checkpoint = f"{root}/_checkpoint"


def loaded_keys(history: DataFrame, low: int | None, high: int | None) -> DataFrame:
    """Keys of loaded rows from run ``low`` to run ``high``; opens only the folders of those runs."""
    folders = F.col("run_folder").between(F.floor(F.lit(low) / RUNS_PER_FOLDER), F.floor(F.lit(high) / RUNS_PER_FOLDER))
    return history.filter(folders & F.col("run_id").between(low, high)).select(*KEY)


class EtlBatch:
    """``foreachBatch`` handler: validate, quarantine, stage, clean, load."""

    def __init__(self, locations: DataFrame, targets: EtlTargets):
        self.locations = locations
        self.targets = targets

    def _not_loaded_before(self, staged: DataFrame, classified: DataFrame, batch_id: int) -> DataFrame:
        spark = staged.sparkSession
        if not path_exists(spark, self.targets.history):
            return staged
        earlier = spark.read.parquet(self.targets.history).filter(F.col("batch_id") < batch_id)
        low, high = classified.agg(F.min("run_id"), F.max("run_id")).first()
        return staged.join(loaded_keys(earlier, low, high), KEY, "left_anti")

    def _refresh_snapshot(self, new_rows: DataFrame, batch_id: int) -> None:
        spark = new_rows.sparkSession
        newest = new_rows.agg(F.max("run_id").alias("r")).first()["r"]
        if newest is None:
            return
        if path_exists(spark, self.targets.snapshot_run):
            current = spark.read.parquet(self.targets.snapshot_run).agg(F.max("run_id").alias("r")).first()["r"]
            if current is not None and current > newest:
                return
        # Only the newest run's raw rows are kept per run, so rebuilding the
        # snapshot reads one run, also when its responses span batches.
        overwrite_partitions(new_rows.filter(F.col("run_id") == newest), self.targets.snapshot_source,
                             ["run_id", "batch_id"])
        run_rows = spark.read.parquet(self.targets.snapshot_source).filter(F.col("run_id") == newest)
        if overwrite_snapshot(spark, clean_compact(run_rows), self.targets.snapshot):
            spark.createDataFrame([(int(newest),)], "run_id long").write.mode("overwrite").parquet(
                self.targets.snapshot_run)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The text of a response isn't needed once it is parsed.
        classified = val.classify(batch).drop("body").persist()
        try:
            rejects = (classified.filter(F.col("outcome") == val.REJECTED)
                       .select("run_id", "location_id", "fetched_at", "status", "reason", "message")
                       .dropDuplicates(KEY).withColumn("batch_id", F.lit(batch_id)))
            overwrite_partitions(rejects, self.targets.quarantine, ["batch_id"], sort_by=KEY)

            accepted = classified.filter(F.col("outcome") == val.ACCEPTED)
            staged = self._not_loaded_before(stage_readings(accepted, self.locations), classified, batch_id)
            staged = staged.withColumn("batch_id", F.lit(batch_id)).persist()
            try:
                if staged.isEmpty():
                    return
                overwrite_partitions(staged, self.targets.staging, ["batch_id"], fmt="json", sort_by=KEY)
                cleaned = clean_full(staged, keep=("run_id", "location_id", "batch_id"))
                cleaned = cleaned.withColumn("run_folder", F.floor(F.col("run_id") / RUNS_PER_FOLDER))
                overwrite_partitions(cleaned, self.targets.history, ["batch_id", "run_folder"], sort_by=KEY)
                self._refresh_snapshot(staged, batch_id)
            finally:
                staged.unpersist()
        finally:
            classified.unpersist()


def incremental_etl(responses_stream: DataFrame, locations: DataFrame, targets: EtlTargets,
                    checkpoint: str | None = None, timeout: float | None = None):
    """Process every landed response available now, then stop (restartable)."""
    writer = responses_stream.writeStream.foreachBatch(EtlBatch(locations, targets))
    return run_available(writer, checkpoint or targets.checkpoint, timeout)


def read_stream_history(spark, targets: EtlTargets) -> DataFrame:
    """History loaded by the stream, keyed by (run_id, location_id); empty before any load."""
    if not path_exists(spark, targets.history):
        fields = {f.name: f.dataType for f in HISTORY.fields}
        schema = T.StructType([T.StructField("run_id", T.LongType()), T.StructField("location_id", T.LongType())]
                              + [T.StructField(c, fields[c]) for c in FULL_COLUMNS])
        return spark.createDataFrame([], schema)
    return spark.read.parquet(targets.history).select(*KEY, *FULL_COLUMNS)
