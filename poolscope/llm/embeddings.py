"""Near-duplicate vectors: an exact range join in a metric space.

On the unit sphere a cosine of t is a distance of sqrt(2 - 2t), so similar
vectors lie within one radius. Pivots from a bounded sample split the space
into cells, each vector at home with its nearest pivot. By the triangle
inequality a vector can only have partners in another cell if it is no further
from that cell's pivot than the cell's own reach plus the radius, and no
further than the radius from the plane between the two pivots; only then is it
copied there. Cells are joined on their own, each pair of cells in one of them,
and large ones in blocks, so a task holds two blocks whatever a cell's size.

A block pair returns counts and a spanning tree of its links, never the links
themselves. Equal vectors are joined once and counted with their copies. Where
vectors fill a space of many dimensions evenly, no bound of this kind excludes
much; the join then compares all blocks, in matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poolscope.operators.graph import connected_components
from poolscope.session import run_folder

BLOCK = 4096  # vectors on one side of a block comparison
CELL = 8192  # vectors per pivot
PIVOTS = 2048  # most pivots; larger cells are joined in more blocks
SAMPLE = 8  # sampled vectors per pivot, from which distant pivots are chosen


def similar_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): vec_id, n_links, component_id, kept.

    n_links counts the other vectors with at least this cosine, computed in
    double precision. component_id is the smallest vec_id reachable over links,
    itself included; kept says that the row has that id. A vector that is null,
    empty or zero or holds a null or non-finite component links with nothing,
    and neither do vectors of different lengths. Rows that repeat id and vector
    count as one. A null vec_id is returned without links and kept."""
    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "similar-vectors")
    vectors.select("vec_id", F.col("embedding").cast(T.ArrayType(T.DoubleType())).alias("embedding")) \
        .mapInArrow(_points, "vec_id bigint, point binary") \
        .withColumn("key", F.md5("point")).write.parquet(f"{folder}/points")
    points = spark.read.parquet(f"{folder}/points")
    usable = points.where(F.col("point").isNotNull() & F.col("vec_id").isNotNull())
    groups = (usable.select("key", "vec_id").distinct().groupBy("key")
              .agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies")))
    classes = (usable.join(groups, "key").where(F.col("vec_id") == F.col("class_id"))
               .select("key", "class_id", "copies", "point").dropDuplicates(["key"]))

    radius = float(np.sqrt(2 - 2 * cosine)) + 1e-9
    sent = spark.sparkContext.broadcast(_pivots(classes))
    classes.mapInArrow(partial(_home, sent=sent), "key string, class_id bigint, copies bigint, point binary, "
                                                  "cell int, reach double").write.parquet(f"{folder}/homes")
    homes = spark.read.parquet(f"{folder}/homes")
    reach = {r["cell"]: r["reach"] for r in homes.groupBy("cell").agg(F.max("reach").alias("reach")).collect()}
    bounds = spark.sparkContext.broadcast((sent.value, reach, radius))
    placed = homes.mapInArrow(partial(_copies, sent=bounds),
                              "cell int, visits boolean, key string, copies bigint, point binary")
    found = _blocks(placed).applyInArrow(_join(cosine), "key string, links bigint, root string").groupBy("key", "root") \
        .agg(F.sum("links").alias("links")).checkpoint()

    links = found.groupBy("key").agg(F.sum("links").alias("links"))
    parts = connected_components(found, "key", "root").withColumnsRenamed({"node": "key", "component": "part"})
    named = groups.join(parts, "key", "left").join(links, "key", "left") \
        .withColumn("part", F.coalesce("part", "key"))
    lowest = named.groupBy("part").agg(F.min("class_id").alias("component_id"))
    named = named.join(lowest, "part").select(
        "key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = points.withColumn("key", F.when(F.col("vec_id").isNotNull(), F.col("key"))).drop("point")
    return linked.join(named, "key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length 1 as bytes; null where a vector cannot have a cosine."""
    for batch in batches:
        lists, points = batch["embedding"], []
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
        values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
        for size, end in zip(sizes, np.cumsum(sizes)):
            v = values[end - size:end]
            top = np.abs(v).max(initial=0)
            v = v / top if 0 < top < np.inf else v[:0]
            points.append((v / np.sqrt(v @ v)).tobytes() if len(v) else None)
        yield pa.record_batch([batch["vec_id"].cast(pa.int64()), pa.array(points, pa.binary())], ["vec_id", "point"])


def _matrix(points: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(points), np.float64).reshape(len(points), -1)


def _pivots(classes: DataFrame) -> dict[int, tuple[int, np.ndarray]]:
    """For each vector length, the number of its first cell and its pivots.

    The sample is the vectors with the smallest hashes; of each length, pivots
    are added where they are furthest from those chosen."""
    n = min(PIVOTS, max(1, classes.count() // CELL))
    rows = classes.select("point").orderBy(F.xxhash64("key"), "key").limit(SAMPLE * n).toArrow()["point"].to_pylist()
    found, first = {}, 0
    for size in sorted({len(p) for p in rows}):
        sample = _matrix([p for p in rows if len(p) == size])
        chosen, near = [0], sample @ sample[0]
        while len(chosen) < min(n, len(sample)) and near.min() < 1 - 1e-9:
            chosen.append(int(near.argmin()))
            near = np.maximum(near, sample @ sample[chosen[-1]])
        found[size] = (first, sample[chosen])
        first += len(chosen)
    return found


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    points = batch["point"].to_pylist()
    sizes = np.array([len(p) for p in points])
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield int(size), at, _matrix([points[k] for k in at])


def _distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _home(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    """Each vector's nearest pivot and its distance; lengths outside the sample share one cell each."""
    for batch in batches:
        cell, reach = np.zeros(batch.num_rows, np.int32), np.zeros(batch.num_rows)
        for size, at, matrix in _by_length(batch):
            first, pivots = sent.value.get(size, (-size, None))
            near = matrix @ pivots.T if pivots is not None else np.zeros((len(at), 1))
            cell[at], reach[at] = first + near.argmax(1), _distance(near.max(1))
        yield pa.record_batch([*batch.columns, pa.array(cell), pa.array(reach)], [*batch.schema.names, "cell", "reach"])


def _copies(batches: Iterator[pa.RecordBatch], sent) -> Iterator[pa.RecordBatch]:
    """Every vector in its cell, and in each later cell where it may have partners."""
    pivots_of, reach, radius = sent.value
    for batch in batches:
        home = batch["cell"].to_numpy()
        rows, cells = [np.arange(batch.num_rows)], [home]
        for size, at, matrix in _by_length(batch):
            first, pivots = pivots_of.get(size, (0, np.zeros((0, size // 8))))
            if len(pivots) < 2:
                continue
            near, own = matrix @ pivots.T, home[at] - first
            furthest = np.array([reach.get(first + k, -np.inf) for k in range(len(pivots))])
            apart = np.maximum(_distance(pivots @ pivots.T), 1e-12)[own]
            beyond = (near[np.arange(len(at)), own][:, None] - near) / apart  # distance to the plane between
            may = (beyond <= radius) & (_distance(near) <= furthest + radius) & (np.arange(len(pivots)) > own[:, None])
            row, other = np.nonzero(may)
            rows.append(at[row])
            cells.append((other + first).astype(np.int32))
        visits = np.arange(sum(map(len, rows))) >= batch.num_rows
        taken = batch.select(["key", "copies", "point"]).take(pa.array(np.concatenate(rows)))
        yield pa.record_batch([pa.array(np.concatenate(cells)), pa.array(visits), *taken.columns],
                              ["cell", "visits", "key", "copies", "point"])


def _blocks(placed: DataFrame):
    """Groups of two blocks: each pair of a cell's own blocks, and each own block with each visiting one."""
    sizes = placed.groupBy("cell").agg(
        *[F.ceil(F.count_if(F.col("visits") == v) / BLOCK).cast("int").alias(name)
          for v, name in ((False, "own"), (True, "visiting"))])
    salt = F.xxhash64("key")
    rows = placed.join(sizes, "cell").withColumn(
        "block", F.when(F.col("visits"), F.col("own") + F.pmod(salt, "visiting")).otherwise(F.pmod(salt, "own")).cast("int"))
    others = F.sequence(F.lit(0), F.when(F.col("visits"), F.col("own")).otherwise(F.col("own") + F.col("visiting")) - 1)
    rows = rows.withColumn("other", F.explode(others))
    return rows.select("cell", F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b"),
                       "block", "key", "copies", "point").groupBy("cell", "a", "b")


def _join(cosine: float):
    def join(table: pa.Table) -> pa.Table:
        keys, copies = table["key"].to_pylist(), table["copies"].to_numpy()
        matrix, block = _matrix(table["point"].to_pylist()), table["block"].to_numpy()
        left = np.flatnonzero(block == block.min())
        right = np.flatnonzero(block == table["b"][0].as_py())
        same = table["a"][0].as_py() == table["b"][0].as_py()
        links, part = np.zeros(len(keys), np.int64), np.arange(len(keys))
        if same or len(np.unique(block)) == 2:
            others = matrix[right].T
            for low in range(0, len(left), 512):
                rows = left[low:low + 512]
                linked = matrix[rows] @ others >= cosine
                if same:
                    linked[np.arange(len(rows)), np.searchsorted(right, rows)] = False
                links[rows] += linked @ copies[right]
                if not same:
                    links[right] += copies[rows] @ linked
                for k in np.flatnonzero(linked.any(1)):
                    joined = np.unique(np.append(part[right[linked[k]]], part[rows[k]]))
                    if len(joined) > 1:
                        part[np.isin(part, joined)] = joined[0]
        found = np.flatnonzero(links)
        return pa.table({"key": pa.array([keys[k] for k in found], pa.string()), "links": pa.array(links[found]),
                         "root": pa.array([keys[part[k]] for k in found], pa.string())})

    return join
