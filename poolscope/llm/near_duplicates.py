"""Near-duplicate documents: MinHash signatures in an LSH forest, confirmed on full shingle sets.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; groups are the connected components. The work:

1. Each text becomes its distinct shingles, a key of the whole set and a
   MinHash signature. Documents with the same set are one class from here on,
   so a million exact copies cost one row.
2. The forest holds the signatures in several sorted orders, each starting at
   another value. Classes that share the first ``DEPTH`` values of an order form
   a region; where that is crowded, those that share ``DEEPER`` values. Sorted
   neighbours in a region have the longest common prefixes. Where their
   signatures look similar enough, they go into one cluster. Regions that still
   hold several clusters are then compared whole, so that no similar pair is
   left out for standing too far apart.
3. Within each cluster full sets are compared. A large cluster is first compared
   in random blocks, which joins nearly all of a group of copies; after that only
   blocks with sets not yet joined meet each other. An index of the shingles in a
   block counts what two sets have in common, so only sets that share something
   cost time.

Steps 2 and 3 return spanning trees, never all pairs of a group, so the output
grows with the documents however alike they are. Intermediate tables lie in the
session's checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from poolscope.llm.words import SPACED, bounded, mix, shingles, split_words
from poolscope.operators.graph import connected_components
from poolscope.session import run_folder

TREES = 20  # sorted orders of the signature
DEPTH = 4  # values that a region shares; at 0.8, one pair in 40,000 shares no region
DEEPER = 8  # values that a crowded region shares
CROWDED = 1000  # classes
CHUNK = 1_000_000  # classes of a region that one task sorts
VALUES = TREES * DEPTH
NEIGHBOURS = 32  # following classes of a region that each class is compared with at first
SIGNATURES = 4096  # on either side of one comparison of a whole region
SLACK = 0.2  # signatures may fall this far below the threshold: over four standard deviations
BLOCK = 500_000  # shingles on either side of one comparison

_rng = np.random.default_rng(11)
_LOW, _HIGH = _rng.integers(0, 1 << 31, (2, VALUES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Words are runs of anything but white space, A-Z lower-cased. A text with
    fewer than ``shingle`` words is one shingle. Documents are linked when
    100 * intersection >= ``percent`` * union. component_id is the smallest
    doc_id reachable over links, itself included, and kept says that the row
    has that id. A null, empty or blank text has no shingles and links with
    nothing. Repeated rows count as one document; where rows of one doc_id hold
    different texts, each text is linked with its own copies. A null doc_id is
    returned with a null component and kept."""
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    texts = docs.select("doc_id", "text")
    texts.mapInArrow(partial(_features, shingle=shingle),
                     "doc_id bigint, n_shingles bigint, key binary, regions array<bigint>, marks binary") \
        .write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    linkable = features.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    classes = linkable.groupBy("key").agg(F.min("doc_id").alias("class_id"))
    linkable.join(classes.withColumnRenamed("key", "class_key"),
                  (F.col("key") == F.col("class_key")) & (F.col("doc_id") == F.col("class_id"))) \
        .dropDuplicates(["class_id"]).select("class_id", "n_shingles", "regions", "marks") \
        .write.parquet(f"{folder}/classes")
    members = spark.read.parquet(f"{folder}/classes")

    clusters = _clusters(members, percent / 100 - SLACK, folder)
    near = _confirmed(clusters, members, texts, shingle, percent, folder)
    named = (classes.join(near.withColumnRenamed("node", "class_id"), "class_id", "left")
             .select("key", F.coalesce("component", "class_id").alias("component_id")))
    found = features.select("doc_id", "n_shingles", "key").join(named, "key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def _features(batches: Iterator[pa.RecordBatch], shingle: int) -> Iterator[pa.RecordBatch]:
    """Per text: size and key of its set, its region in each order at both depths, and a byte of each value."""
    for batch in bounded(batches):
        words, n = split_words(batch["text"], SPACED), batch.num_rows
        sizes, keys = np.zeros(n, np.int64), []
        signature = np.full((n, VALUES), 0xFFFFFFFF, np.uint32)
        for k in range(n):
            own = shingles(words, shingle, k)
            sizes[k] = len(own)
            keys.append(np.array([len(own), own.sum(), mix(own + np.uint64(1)).sum()], np.uint64).tobytes())
            for at in range(0, len(own), 4096):
                part = own[at:at + 4096]
                low, high = part.astype(np.uint32), (part >> np.uint64(32)).astype(np.uint32)
                np.minimum(signature[k], (low * _LOW + high * _HIGH).min(1), out=signature[k])
        regions = np.zeros((n, 2, TREES), np.uint64)
        for t in range(TREES):
            total = np.full(n, t + 1, np.uint64)
            for d in range(DEEPER):
                total = mix(total + signature[:, (t * DEPTH + d) % VALUES])
                if d + 1 in (DEPTH, DEEPER):
                    regions[:, int(d + 1 == DEEPER), t] = total
        lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * 2 * TREES),
                                         pa.array(regions.reshape(-1).view(np.int64)))
        marks = [row.tobytes() for row in signature.astype(np.uint8)]
        yield pa.record_batch([batch["doc_id"].cast(pa.int64()), pa.array(sizes), pa.array(keys, pa.binary()),
                               lists, pa.array(marks, pa.binary())],
                              ["doc_id", "n_shingles", "key", "regions", "marks"])


def _saved(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` as a table of known size: where it is small, Spark joins large texts without moving them."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _clusters(members: DataFrame, least: float, folder: str) -> DataFrame:
    """(node, component) of all classes with a similar signature in a region of theirs."""
    places = members.select("class_id", F.posexplode(F.slice("regions", 1, TREES)).alias("tree", "region"))
    shared = places.groupBy("region").agg(F.count(F.lit(1)).alias("classes"))
    rows = places.join(shared.where(F.col("classes") > 1), "region").join(members, "class_id")
    chunk = F.pmod(F.xxhash64("class_id", "tree"), F.ceil(F.col("classes") / CHUNK))
    region = F.when(F.col("classes") > CROWDED, F.xxhash64(F.get("regions", F.col("tree") + TREES), chunk)) \
        .otherwise(F.col("region"))
    order = F.concat(F.expr(f"substring(marks, tree * {DEPTH} + 1)"), F.expr(f"substring(marks, 1, tree * {DEPTH})"))
    clusters = connected_components(
        rows.select(region.alias("region"), order.alias("marks"), "class_id", "n_shingles")
        .repartition("region").sortWithinPartitions("region", "marks")
        .mapInArrow(partial(_similar, least=least, neighbours=NEIGHBOURS), "src bigint, dst bigint"))

    wide = places.join(shared.where(F.col("classes") > NEIGHBOURS + 1), "region").select("region", "class_id")
    rest = _saved(_meetings(_with_part(wide, clusters), "region", F.lit(1), SIGNATURES), f"{folder}/regions")
    if rest.isEmpty():
        return clusters
    return _joined(clusters, rest.join(members.select("class_id", "n_shingles", "marks"), "class_id")
                   .groupBy("region", "low", "high").applyInArrow(_alike(least), "src bigint, dst bigint"))


def _with_part(rows: DataFrame, parts: DataFrame) -> DataFrame:
    """``rows`` with the component of their class, the class itself where it has none."""
    named = parts.select(F.col("node").alias("class_id"), "component")
    return rows.join(named, "class_id", "left").withColumn("part", F.coalesce("component", "class_id")).drop("component")


def _joined(parts: DataFrame, links: DataFrame) -> DataFrame:
    """The components ``parts`` after some more links."""
    return connected_components(parts.select(F.col("component").alias("src"), F.col("node").alias("dst")).union(links))


def _meetings(rows: DataFrame, group: str, weight: Column, block: int) -> DataFrame:
    """``rows`` (class_id, part, a group) repeated for each pair of blocks (low, high) they are compared in.

    Any two rows of one group but of different parts meet in some pair. A part
    heavier than a block has blocks of its own, which never meet each other;
    all other parts of the group share blocks. Groups of one part are left out."""
    parts = rows.groupBy(group, "part").agg(F.sum(weight).alias("total"))
    owner = F.when(F.col("total") > block, F.col("part"))
    groups = parts.groupBy(group).agg(
        F.count(F.lit(1)).alias("parts"), F.sum(F.when(owner.isNull(), F.col("total"))).alias("shared")).where("parts > 1")
    parts = parts.join(groups, group).select(
        group, "part", owner.alias("owner"),
        F.ceil(F.when(owner.isNull(), F.col("shared")).otherwise(F.col("total")) / block).alias("slots"))
    blocks = (parts.select(group, "owner", "slots").distinct()
              .select(group, "owner", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slots") - 1)).alias("slot"))
              .groupBy(group).agg(F.collect_list(F.struct("owner", "slot")).alias("blocks")))
    own = F.struct("owner", F.pmod(F.xxhash64("class_id"), F.col("slots")).alias("slot"))
    met = (rows.join(parts, [group, "part"]).join(blocks, group)
           .withColumn("own", own).withColumn("other", F.explode("blocks"))
           .where(F.col("owner").isNull() | ~F.col("owner").eqNullSafe(F.col("other.owner")))
           .where((F.size("blocks") == 1) | ~F.col("own").eqNullSafe(F.col("other"))))
    return met.select(*rows.columns, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def _similar(batches: Iterator[pa.RecordBatch], least: float, neighbours: int) -> Iterator[pa.RecordBatch]:
    """Links that connect classes with similar signatures among the next ones of their region."""
    held = None  # the last rows of the batch before
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        region, ids, size = (table[c].to_numpy() for c in ("region", "class_id", "n_shingles"))
        marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, VALUES)
        pairs = [np.zeros((2, 0), np.int64)]
        for step in range(1, min(neighbours, len(ids) - 1) + 1):
            a = np.flatnonzero(region[step:] == region[:-step])
            if not len(a):
                break
            b = a + step
            fit = np.minimum(size[a], size[b]) >= least * np.maximum(size[a], size[b])
            a, b = a[fit], b[fit]
            alike = (marks[a] == marks[b]).mean(1) >= least
            pairs.append(np.stack((a[alike], b[alike])))
        part = join_parts(np.arange(len(ids)), *np.concatenate(pairs, 1))
        moved = np.flatnonzero(part != np.arange(len(ids)))
        yield pa.record_batch([pa.array(ids[part[moved]]), pa.array(ids[moved])], ["src", "dst"])
        held = table.slice(max(0, len(ids) - neighbours))


def _alike(least: float):
    """Links that connect classes of different parts with similar signatures."""
    def compare(table: pa.Table) -> pa.Table:
        ids, part, size = (table[c].to_numpy() for c in ("class_id", "part", "n_shingles"))
        marks, n = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, VALUES), len(ids)
        columns, a, b = np.ascontiguousarray(marks.T), [], []
        for low in range(0, n, 256):
            high = min(n, low + 256)
            same = np.zeros((high - low, n - low), np.uint8)
            for values in columns:
                same += values[low:high, None] == values[None, low:]
            x, y = np.nonzero(same >= least * VALUES)
            x, y = x + low, y + low
            fit = (part[x] != part[y]) & (np.minimum(size[x], size[y]) >= least * np.maximum(size[x], size[y]))
            a, b = _tree(n, [*a, x[fit]], [*b, y[fit]])
        return pa.table({"src": pa.array(ids[a[0]], pa.int64()), "dst": pa.array(ids[b[0]], pa.int64())})

    return compare


def join_parts(part: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each element's part, after linking each a with its b."""
    while True:
        low = np.minimum(part[a], part[b])
        new = part.copy()
        for end in (a, b, part[a], part[b]):
            np.minimum.at(new, end, low)
        new = new[new]
        if np.array_equal(new, part):
            return part
        part = new


def _confirmed(clusters: DataFrame, members: DataFrame, texts: DataFrame, shingle: int, percent: int,
               folder: str) -> DataFrame:
    """(node, component) of all classes linked with another by their full sets.

    Small clusters share a comparison until it holds about a block. A large one
    is cut into random blocks in two ways; then its parts still apart meet."""
    rows = clusters.withColumnRenamed("node", "class_id").join(members.select("class_id", "n_shingles"), "class_id")
    sizes = rows.groupBy("component").agg(F.sum("n_shingles").alias("total"))
    sizes = sizes.withColumn("blocks", F.ceil(F.col("total") / BLOCK)).checkpoint()
    groups = int((sizes.agg(F.sum("total")).first()[0] or 0) * 4 // BLOCK) + 1
    rows = rows.join(sizes, "component").withColumnRenamed("component", "cluster")
    large = F.col("blocks") > 1
    texts = texts.dropna(subset=["doc_id"]).withColumnRenamed("doc_id", "class_id")
    compare, links = _compare(shingle, percent), "src bigint, dst bigint"
    small = rows.where(~large).select(
        "class_id", F.lit(None).cast("bigint").alias("cluster"), F.lit(0).alias("way"),
        F.pmod(F.xxhash64("cluster"), F.lit(groups)).alias("block"))
    cut = rows.where(large).withColumn("way", F.explode(F.array(F.lit(1), F.lit(2)))).select(
        "class_id", "cluster", "way", F.pmod(F.xxhash64("class_id", "way"), F.col("blocks")).alias("block"))
    blocks = _saved(small.unionByName(cut).withColumn("part", F.col("class_id")), f"{folder}/blocks")
    near = connected_components(
        blocks.join(texts, "class_id").groupBy("cluster", "way", "block").applyInArrow(compare, links))
    apart = _with_part(rows.where(large).select("cluster", "class_id", "n_shingles"), near)
    rest = _saved(_meetings(apart, "cluster", F.col("n_shingles"), BLOCK), f"{folder}/apart")
    if rest.isEmpty():
        return near
    return _joined(near, rest.join(texts, "class_id").groupBy("cluster", "low", "high").applyInArrow(compare, links))


def _compare(shingle: int, percent: int):
    """Links that connect classes of different parts whose full sets are similar enough."""
    def compare(table: pa.Table) -> pa.Table:
        ids, part, n = table["class_id"].to_numpy(), table["part"].to_numpy(), table.num_rows
        words = split_words(table["text"].combine_chunks(), SPACED)
        sets = [shingles(words, shingle, k) for k in range(n)]
        size = np.array([len(x) for x in sets])
        owner, first = np.repeat(np.arange(n), size), np.concatenate(([0], np.cumsum(size)))
        # Postings: the sets that hold each shingle, one run per distinct shingle.
        every = np.concatenate(sets)
        order = np.argsort(every, kind="stable")
        run = np.flatnonzero(np.diff(every[order], prepend=~every[order[:1]]))
        length = np.diff(run, append=len(order))
        posting, of = owner[order], np.empty(len(order), np.int64)
        of[order] = np.repeat(np.arange(len(run)), length)
        a, b = [], []
        for k in range(n):
            mine = of[first[k]:first[k + 1]]
            mine = mine[length[mine] > 1]
            if not len(mine):
                continue
            count = length[mine]
            at = np.repeat(run[mine] - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(posting[at], minlength=n)
            linked = np.flatnonzero((100 * common >= percent * (size[k] + size - common)) & (part != part[k]))
            if len(linked):
                a.append(np.full(len(linked), k))
                b.append(linked)
                if len(a) >= 256:
                    a, b = _tree(n, a, b)
        a, b = _tree(n, a, b)
        return pa.table({"src": pa.array(ids[a[0]], pa.int64()), "dst": pa.array(ids[b[0]], pa.int64())})

    return compare


def _tree(n: int, a: list[np.ndarray], b: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """As many links as connect the same elements."""
    part = join_parts(np.arange(n), *(np.concatenate([np.zeros(0, np.int64), *x]) for x in (a, b)))
    moved = np.flatnonzero(part != np.arange(n))
    return [part[moved]], [moved]
