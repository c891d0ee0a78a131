"""Ordered scans that stay parallel when one group holds most of the rows.

A plain ``row_number()`` or running ``max`` over ``Window.partitionBy(key)``
sends every row of a key to one task; a global ``Window.orderBy`` sends the
whole table to one task. Here the rows are range-partitioned on
(group keys, order keys) into slices of bounded size, so a hot group is split
over many slices. Each slice is scanned on its own, a small table of per-slice
totals (one row per slice and group) supplies what came before the slice, and
the two are combined. The per-slice table is as small as the number of slices
plus the number of groups, so joining it back is cheap: it is broadcast
outright when there are no groups (one row per slice), and otherwise AQE
broadcasts it once it has measured it. Positions cost one range shuffle and
one checkpoint write of the (already projected) input; running sums and
maxima add one hash shuffle for the in-slice window.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from heatwatch.session import chunk_count

SLICE = "_slice"


def _sliced(df: DataFrame, keys: list[str], order: list[Column], n: int) -> DataFrame:
    """Range-partition on (keys, order) into ``n`` slices, tagged and checkpointed.

    The slice of a row must be the same wherever it is read. Range bounds
    come from sampling, and two separately planned exchanges may sample
    differently, so the sliced rows are materialized once in the shared
    checkpoint folder; partition i of the result is slice i, and the copy
    survives executor loss.
    """
    return (df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *order)
            .withColumn(SLICE, F.spark_partition_id())
            .checkpoint(eager=True))


def _join_carry(local: DataFrame, carry: DataFrame, keys: list[str]) -> DataFrame:
    cond = [local[SLICE] == carry["_ck_slice"]] + [
        local[k].eqNullSafe(carry[f"_ck_{k}"]) for k in keys]
    if not keys:
        # Without groups the carry table has exactly one row per slice.
        carry = F.broadcast(carry)
    return local.join(carry, reduce(lambda a, b: a & b, cond), "left")


def running_aggregates(df: DataFrame, order: list[Column], partition_by: list[str] | tuple = (),
                       sums: dict[str, Column] | None = None,
                       maxes: dict[str, Column] | None = None,
                       exclusive: bool = False, slices: int | None = None) -> DataFrame:
    """Add running sums and maxima over ``order`` within ``partition_by``.

    ``sums`` and ``maxes`` map an output name to the expression accumulated.
    With ``exclusive`` the current row is left out (values of earlier rows
    only). Running sums of nothing are 0, running maxima of nothing are null.
    ``order`` must be a total order for the result to be deterministic.
    """
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    keys = list(partition_by)
    n = slices or chunk_count(df.sparkSession)

    value_cols = ([v.alias(f"_sv_{k}") for k, v in sums.items()]
                  + [v.alias(f"_mv_{k}") for k, v in maxes.items()])
    ranged = _sliced(df.select("*", *value_cols), keys, order, n)

    upper = -1 if exclusive else Window.currentRow
    local_w = (Window.partitionBy(*keys, SLICE).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, upper))
    local = ranged.select(
        "*",
        *[F.sum(f"_sv_{k}").over(local_w).alias(f"_sl_{k}") for k in sums],
        *[F.max(f"_mv_{k}").over(local_w).alias(f"_ml_{k}") for k in maxes])

    per_slice = ranged.groupBy(*keys, SLICE).agg(
        *[F.sum(f"_sv_{k}").alias(f"_st_{k}") for k in sums],
        *[F.max(f"_mv_{k}").alias(f"_mt_{k}") for k in maxes])
    before_w = (Window.partitionBy(*keys).orderBy(SLICE)
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_slice.select(
        *[F.col(k).alias(f"_ck_{k}") for k in keys], F.col(SLICE).alias("_ck_slice"),
        *[F.sum(f"_st_{k}").over(before_w).alias(f"_sc_{k}") for k in sums],
        *[F.max(f"_mt_{k}").over(before_w).alias(f"_mc_{k}") for k in maxes])

    joined = _join_carry(local, carry, keys)

    out = [F.col(c) for c in df.columns]
    out += [(F.coalesce(F.col(f"_sl_{k}"), F.lit(0)) + F.coalesce(F.col(f"_sc_{k}"), F.lit(0))).alias(k)
            for k in sums]
    out += [F.greatest(F.col(f"_ml_{k}"), F.col(f"_mc_{k}")).alias(k) for k in maxes]
    return joined.select(*out)


def with_position(df: DataFrame, order: list[Column], partition_by: list[str] | tuple = (),
                  name: str = "position", slices: int | None = None) -> DataFrame:
    """1-based position in ``order`` within ``partition_by``, computed in parallel.

    Each slice is sorted in place (no further shuffle) and numbered with
    ``monotonically_increasing_id``, whose low 33 bits count rows within a
    partition. A row's position is the number of rows of its group in
    earlier slices plus its distance from the group's first row in its own
    slice. Rows that tie on the whole order take adjacent positions in either
    order.
    """
    keys = list(partition_by)
    n = slices or chunk_count(df.sparkSession)
    sort_keys = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    numbered = (_sliced(df, keys, order, n).sortWithinPartitions(*sort_keys)
                .withColumn("_row", F.monotonically_increasing_id()))

    per_slice = numbered.groupBy(*keys, SLICE).agg(F.count(F.lit(1)).alias("_n"),
                                                   F.min("_row").alias("_first"))
    before_w = (Window.partitionBy(*keys).orderBy(SLICE)
                .rowsBetween(Window.unboundedPreceding, -1))
    carry = per_slice.select(
        *[F.col(k).alias(f"_ck_{k}") for k in keys], F.col(SLICE).alias("_ck_slice"),
        F.coalesce(F.sum("_n").over(before_w), F.lit(0)).alias("_before"), "_first")
    joined = _join_carry(numbered, carry, keys)
    position = F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(1)
    return joined.select(*[F.col(c) for c in df.columns], position.alias(name))
