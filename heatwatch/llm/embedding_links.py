"""Near-duplicate embeddings by an exact metric range join.

The angle between two vectors is a metric. A bounded sample of vectors serves as pivots,
and each vector lives in the cell of its nearest pivot. By the triangle inequality, a
vector within the wanted angle of some resident of a cell is no further from the cell's
pivot than that angle and the cell's radius together. Only such vectors visit the cell, so
cells are joined independently and no pair is lost. A second bound comes from the plane
halfway between two pivots, which a pair in two cells has to cross.

Tight groups far from each other need few visits. The more directions in which vectors
spread evenly, the more cells they visit, up to all of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatwatch.llm.cells import MEETING, with_meetings
from heatwatch.llm.components import component_roots
from heatwatch.llm.storage import stored

MIN_COSINE = 0.95
# So many numbers are in a block of vectors at most, and in each product of two blocks' parts.
BLOCK_NUMBERS = 1 << 19
PRODUCT_NUMBERS = 1 << 22
# Pivots are held by every task.
MAX_PIVOTS = 1024
_ROUNDING = 1e-9


def unit_vectors(column: pa.Array, dimensions: int) -> np.ndarray:
    """The vectors at length 1; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), dimensions))
    out[np.arange(dimensions) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _can_be_compared(vector: str) -> F.Column:
    """Whether all components are finite numbers and one at least isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _cell_radii(classes: DataFrame, pivots: np.ndarray) -> np.ndarray:
    """The largest angle between each pivot and a resident of its cell; less than nothing for an empty cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        radii = np.full(len(pivots), -np.inf)
        for batch in batches:
            nearest = unit_vectors(batch.column("vector"), pivots.shape[1]) @ pivots.T
            np.maximum.at(radii, nearest.argmax(axis=1), _angles(nearest.max(axis=1)))
        yield pa.RecordBatch.from_arrays([pa.array(range(len(radii)), pa.int32()), pa.array(radii)], ["cell", "radius"])

    found = classes.select("vector").mapInArrow(run, "cell int, radius double").groupBy("cell").agg(F.max("radius"))
    radii = np.full(len(pivots), -np.inf)
    for cell, radius in found.collect():
        radii[cell] = radius
    return radii


def _cell_members(classes: DataFrame, pivots: np.ndarray, min_cosine: float) -> DataFrame:
    """Each vector in its own cell, and in every cell that may hold a partner of it.

    Of two cells, only one is visited by the other's residents, so each pair meets once.
    """
    radii, reach = _cell_radii(classes, pivots), math.acos(min_cosine)
    gaps = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)
    cells = np.arange(len(pivots))
    visited = (cells[:, None] < cells[None]) == ((cells[:, None] + cells[None]) % 2 == 0)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = unit_vectors(batch.column("vector"), pivots.shape[1]) @ pivots.T
            home = cosines.argmax(axis=1)
            near = _angles(cosines) <= radii + reach + _ROUNDING
            near &= cosines.max(axis=1, keepdims=True) - cosines <= math.sin(reach) * gaps[home] + _ROUNDING
            near &= visited[home]
            near[np.arange(len(home)), home] = True
            row, cell = np.nonzero(near)
            found = batch.take(pa.array(row))
            yield pa.RecordBatch.from_arrays(
                [pa.array(cell, pa.int32()), pa.array(cell != home[row]), *found.columns], ["cell", "visitor", *found.schema.names])

    kept = classes.select("id", "copies", "vector")
    return kept.mapInArrow(run, f"cell int, visitor boolean, {', '.join(f'{n} {t}' for n, t in kept.dtypes)}")


def _groups(linked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows and the columns of each group that a matrix of links connects."""
    left = linked.any(axis=1)
    while left.any():
        rows = np.array([left.argmax()])
        while True:
            columns = np.flatnonzero(linked[rows].any(axis=0))
            more = np.flatnonzero(linked[:, columns].any(axis=1))
            if len(more) == len(rows):
                break
            rows = more
        left[rows] = False
        yield rows, columns


def _compare(min_cosine: float, dimensions: int):
    """Compare two blocks: (id, n_links, root), where roots connect what links connect within the blocks."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        own, low, high = (group.column(c).to_numpy() for c in ("own", "low", "high"))
        vectors = unit_vectors(group.column("vector").chunk(0), dimensions)
        ids, copies = group.column("id").to_numpy(), group.column("copies").to_numpy().astype(float)
        a, b = np.flatnonzero(own == low), np.flatnonzero(own == high)
        alone = low[0] == high[0]
        linked = np.zeros((len(a), len(b)), bool)
        n_links = np.zeros(len(ids))
        step = max(1, PRODUCT_NUMBERS // max(1, len(b)))
        for at in range(0, len(a), step):
            some, part = a[at:at + step], linked[at:at + step]
            np.greater_equal(vectors[some] @ vectors[b].T, min_cosine, out=part)
            if alone:
                np.fill_diagonal(part[:, at:], False)
            else:
                n_links[b] += copies[some] @ part
            n_links[some] += part @ copies[b]
        roots = np.zeros(len(ids), np.int64)
        for some_a, some_b in _groups(linked):
            members = np.concatenate([a[some_a], b[some_b]])
            roots[members] = ids[members].min()
        found = np.flatnonzero(n_links)
        return pa.table({"id": ids[found], "n_links": n_links[found].astype(np.int64), "root": roots[found]})

    return run


def _links(classes: DataFrame, min_cosine: float) -> DataFrame:
    """(id, n_links, root) from each meeting of blocks; ``n_links`` of an id add up."""
    total, dimensions = classes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    block = max(1, BLOCK_NUMBERS // dimensions)
    chosen = classes.orderBy(F.xxhash64("id"), "id").limit(max(1, min(MAX_PIVOTS, -(-total // block)))).select("vector")
    pivots = unit_vectors(chosen.toArrow().column("vector").combine_chunks(), dimensions) if total else np.ones((1, 1))
    members = stored(_cell_members(classes, pivots, min_cosine), "embedding-cells")
    return with_meetings(members, "id", block).groupBy(*MEETING).applyInArrow(
        _compare(min_cosine, dimensions), "id long, n_links long, root long")


def link_embeddings(embeddings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Link every two vectors whose cosine is ``min_cosine`` (above 0) or more, and group them.

    ``embeddings`` has vec_id and embedding. Returns (vec_id, n_links, component_id, kept) for each
    row: how many other rows it is linked with, the least vec_id that links lead to,
    itself included, and whether that is its own. Equal vectors are compared once, however many
    there are. A vector that is null, empty or zero or holds a null or non-finite component links
    with nothing, and so does a row without vec_id, which is kept. Vectors of different length
    are compared as if the shorter one ended in zeros. Rows that repeat a vec_id are expected to
    repeat its vector.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").alias("vector"))
    comparable = rows.where(_can_be_compared("vector") & F.col("vec_id").isNotNull())
    classes = stored(comparable.groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                     "embedding-classes")
    links = stored(_links(classes, min_cosine), "embedding-links")
    counted = links.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    grouped = classes.join(counted, "id", "left").join(
        component_roots(links.select("id", "root")).withColumnRenamed("node", "id"), "id", "left")
    known = grouped.select("vector", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                           F.coalesce("root", "id").alias("component_id"))
    # Vectors that can't be compared would all meet in one task if they took part in the join.
    found = comparable.join(known, "vector").select("vec_id", "n_links", "component_id")
    alone = rows.where(~(_can_be_compared("vector") & F.col("vec_id").isNotNull())).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate group of every embedding, and which one of each group to keep."""
    return link_embeddings(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
