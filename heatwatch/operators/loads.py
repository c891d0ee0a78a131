"""Set-based loads that equal running the hourly load run after run.

Instead of looping over runs on the driver, every run is processed in one
job: ids follow (run, hottest first, tie) order, the snapshot is the newest
non-empty run, and per-run state after each load comes from running totals
over the per-run table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from heatwatch.functions import strip_whitespace
from heatwatch.operators.batches import hottest_first_order
from heatwatch.operators.ordered import running_aggregates, with_position
from heatwatch.schemas import HISTORY_COLUMNS


def with_history_ids(cleaned: DataFrame, start_after: int = 0, tie: str = "obs_seq",
                     loaded_at=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Assign rising ids in load order and a load time; returns the 21 history columns, then ``keep``.

    Ids continue after ``start_after`` (the target's largest id). The
    numbering is a parallel ordered scan, never a single-task row_number.
    """
    order = [F.col("run_id").asc()] + hottest_first_order(tie)
    ranked = with_position(cleaned, order, name="_pos")
    stamp = F.current_timestamp() if loaded_at is None else F.lit(loaded_at).cast("timestamp")
    return ranked.select((F.col("_pos") + F.lit(start_after)).alias("id"),
                         *[c for c in HISTORY_COLUMNS if c not in ("id", "created_at")],
                         stamp.alias("created_at"), *keep)


def newest_run_rows(batch: DataFrame) -> DataFrame:
    """Rows of the largest run_id in ``batch`` (a scalar subquery, no join)."""
    newest = batch.agg(F.max("run_id")).scalar()
    return batch.filter(F.col("run_id") == newest)


def replay_state(run_ids: DataFrame, staged: DataFrame) -> DataFrame:
    """History and snapshot state right after each run's load.

    history_rows: rows appended so far; snapshot_rows: size of the newest
    non-empty batch so far; provinces: distinct stripped names so far;
    newest: latest reading time so far.
    """
    per_name = staged.where("run_id IS NOT NULL").groupBy("run_id", strip_whitespace("province").alias("name")).agg(
        F.count(F.lit(1)).alias("size"), F.max("timestamp").alias("run_newest"))
    batch = per_name.groupBy("run_id").agg(F.sum("size").alias("size"), F.max("run_newest").alias("run_newest"))
    # Both groupings use the same columns, so Spark reads and parses the responses once for the two.
    first_seen = (per_name.groupBy("name").agg(F.min(F.struct("run_id", "size", "run_newest")).alias("first"))
                  .groupBy("first.run_id").agg(F.count(F.lit(1)).alias("new_names")))
    per_run = (run_ids.distinct().join(batch, "run_id", "left").join(first_seen, "run_id", "left")
               .fillna(0, ["size", "new_names"]))
    last_batch = F.when(F.col("size") > 0, F.struct(F.col("run_id").alias("r"), F.col("size").alias("s")))
    state = running_aggregates(
        per_run, [F.col("run_id").asc()],
        sums={"history_rows": F.col("size"), "provinces": F.col("new_names")},
        maxes={"newest": F.col("run_newest"), "last_batch": last_batch})
    return state.select("run_id", F.col("history_rows").cast("long").alias("history_rows"),
                        F.coalesce(F.col("last_batch.s"), F.lit(0)).cast("long").alias("snapshot_rows"),
                        F.col("provinces").cast("long").alias("provinces"), "newest")


def stage_row_counts(classified: DataFrame, locations: DataFrame, cleaned: DataFrame | None = None,
                     loaded: DataFrame | None = None) -> DataFrame:
    """Rows per run at each stage: requested, accepted, staged, cleaned, loaded.

    ``classified`` is the output of ``validate.classify``. ``cleaned`` and ``loaded``
    have a run_id for each row that came through those stages; without them, a load
    is taken to keep every staged row. Copies count once, and every stage appears
    for every run, with zero counts.
    """
    listed = locations.select("location_id", F.lit(1).alias("listed"))
    per_place = (classified.select("run_id", "location_id",
                                   (F.col("outcome") == "accepted").cast("int").alias("ok"))
                 .groupBy("run_id", "location_id").agg(F.max("ok").alias("ok"))
                 .join(listed, "location_id", "left"))
    per_run = per_place.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("requested"), F.sum("ok").cast("long").alias("accepted"),
        F.sum(F.col("ok") * F.coalesce(F.col("listed"), F.lit(0))).cast("long").alias("staged"))
    for name, rows in (("cleaned", cleaned), ("loaded", loaded)):
        if rows is None:
            per_run = per_run.withColumn(name, F.col("staged"))
        else:
            counted = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias(name))
            per_run = per_run.join(counted, "run_id", "left").fillna(0, [name])
    return per_run.select("run_id", F.expr(
        "stack(5, 'requested', requested, 'accepted', accepted, 'staged', staged, "
        "'cleaned', cleaned, 'loaded', loaded) AS (stage, n)"))
