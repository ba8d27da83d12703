"""Graph operators over edge DataFrames.

``connected_components`` labels each node with the smallest node it can reach.

``distinct_neighbour_counts`` counts, exactly, how many distinct nodes share
at least one link with each node, without emitting node pairs: nodes get
integer ids, each link target keeps a mask of its nodes for every 64 of them,
and the masks are combined once for every distinct set of targets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from poolscope.session import checkpoint_root

SET_BLOCK = 1024  # nodes whose sets of targets meet the masks together
WORDS = 256  # masks of 64 nodes that lie in one row


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Components of an undirected graph given as rows (src, dst).

    Returns (node, component) for every node, component being the smallest
    node of its component. Links with a NULL end are left out; a node linked
    only with itself is a component of its own. Nodes may be of any type that
    sorts.

    Each round replaces links by links to smaller nodes in two steps: every
    node first points its larger neighbours at the smallest node it sees,
    then its smaller ones. Only links between (node, smaller node) remain,
    so the table never grows, and the rounds needed grow with the logarithm
    of the longest chain. A node with very many links costs nothing extra:
    minimums combine before the shuffle, and the joins back can be split.
    The links are saved in every round, so a plan never spans two rounds."""
    checkpoint_root(edges.sparkSession)
    ends = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
            .where(F.col("a").isNotNull() & F.col("b").isNotNull()))
    links = ends.select(F.when(F.col("a") > F.col("b"), F.col("a")).otherwise(F.col("b")).alias("node"),
                        F.when(F.col("a") > F.col("b"), F.col("b")).otherwise(F.col("a")).alias("low"))
    links = links.distinct().checkpoint()
    pairs = links.where(F.col("node") != F.col("low"))
    now, before = _state(pairs), None
    while now != before:
        pairs = _point_smaller(_point_larger(pairs)).checkpoint()
        now, before = _state(pairs), now
    # Every remaining link leads to the smallest node of its component.
    both = F.explode(F.array(F.struct("node", F.col("low").alias("component")),
                             F.struct(F.col("low").alias("node"), F.col("low").alias("component"))))
    alone = links.where(F.col("node") == F.col("low")).join(pairs, "node", "left_anti")
    return pairs.unionByName(alone).select(both.alias("found")).select("found.*").distinct()


def _state(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "low"))).first())


def _point_larger(pairs: DataFrame) -> DataFrame:
    """Every node's larger neighbours get linked with the smallest node it sees."""
    seen = (pairs.groupBy(F.col("low").alias("via")).agg(F.min("low").alias("least"))
            .unionByName(pairs.groupBy(F.col("node").alias("via")).agg(F.min("low").alias("least")))
            .groupBy("via").agg(F.min("least").alias("least")))
    return (pairs.join(seen, pairs["low"] == seen["via"])
            .select("node", F.col("least").alias("low")))


def _point_smaller(pairs: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours get linked with the smallest of them."""
    least = pairs.groupBy(F.col("node").alias("via")).agg(F.min("low").alias("least"))
    moved = (pairs.join(least, pairs["node"] == least["via"])
             .where(F.col("low") != F.col("least"))
             .select(F.col("low").alias("node"), F.col("least").alias("low")))
    return moved.unionByName(least.select(F.col("via").alias("node"), F.col("least").alias("low"))) \
        .distinct()


def number_nodes(nodes: DataFrame, key: Sequence[str], distinct: bool = True) -> DataFrame:
    """Give each distinct node a dense id 1..N.

    Nodes are spread over as many hash buckets as the session has shuffle
    partitions and numbered within their bucket; each bucket's offset comes from
    the running total of the bucket sizes, one row per bucket.  No step
    sees all nodes in one task, and dense ids keep the masks of the
    neighbour count short.  With ``distinct=False`` the
    rows are taken as already distinct on ``key`` and keep their other columns."""
    key = list(key)
    buckets = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64(*key), F.lit(buckets))
    within = Window.partitionBy("__bucket").orderBy(*[F.asc_nulls_first(c) for c in key])
    base = nodes.select(*key).distinct() if distinct else nodes
    numbered = (base.withColumn("__bucket", bucket)
                .withColumn("__rn", F.row_number().over(within)))
    sizes = numbered.groupBy("__bucket").agg(F.count(F.lit(1)).alias("__size"))
    # One row per bucket, so this window is small.
    running = Window.orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__bucket", F.coalesce(F.sum("__size").over(running), F.lit(0))
                           .alias("__offset"))
    return (numbered.join(F.broadcast(offsets), "__bucket")
            .withColumn("__id", F.col("__offset") + F.col("__rn"))
            .drop("__bucket", "__rn", "__offset"))


def distinct_neighbour_counts(edges: DataFrame, node: Sequence[str], via: str) -> DataFrame:
    """For each node, ``targets`` = its distinct ``via`` targets, and ``reach`` = distinct
    nodes (itself included) linked to at least one of them. NULL parts of the
    node key are values; links with a NULL target are left out.

    Nodes with the same targets have the same reach, so it is worked out once for
    every distinct set of targets. The work is cut into cells of SET_BLOCK nodes' sets
    and 64 * WORDS nodes, and each cell combines masks row by row: what a task holds
    does not grow with the number of nodes. The sets are gathered per node: use this
    where a node has at most some thousands of targets."""
    node = list(node)
    checkpoint_root(edges.sparkSession)
    saved = (edges.where(F.col(via).isNotNull()).groupBy(*node)
             .agg(F.collect_set(via).alias("__targets")).checkpoint())  # so that what produced the links runs once
    nodes = number_nodes(saved, node, distinct=False)
    targets = (number_nodes(saved.select(F.explode("__targets").alias("__via")), ["__via"])
               .select("__via", (F.col("__id") - 1).cast("int").alias("__t")))
    links = (nodes.select("__id", F.explode("__targets").alias("__via")).join(targets, "__via")
             .select("__id", "__t"))
    last = saved.agg(F.count(F.lit(1))).scalar()  # the largest id

    # For every 64 nodes, one mask per target, in the order of the targets: which of the nodes it links.
    none = targets.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.shiftright(last, 6))).alias("__word"), "__t",
                          F.lit(0).cast("bigint").alias("__bit"))
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col("__id") % 64).cast("int"))
    masks = (links.select(F.shiftright("__id", 6).alias("__word"), "__t", bit.alias("__bit")).unionByName(none)
             .groupBy("__word", "__t").agg(F.bit_or("__bit").alias("__mask"))
             .groupBy("__word").agg(F.array_sort(F.collect_list(F.struct("__t", "__mask")))["__mask"].alias("__masks"))
             .groupBy(F.floor(F.col("__word") / WORDS).alias("__chunk")).agg(F.collect_list("__masks").alias("__words"))
             .withColumn("__block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(last / SET_BLOCK)))))

    sets = links.groupBy("__id").agg(F.array_sort(F.collect_list("__t")).alias("__set"))
    cells = (sets.groupBy("__set").agg(F.floor(F.min("__id") / SET_BLOCK).alias("__block"))
             .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(last / (64 * WORDS))))))
    # Cells are small and dear to work out, so they are dealt to a fixed number of tasks.
    tasks = int(saved.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = cells.repartition(tasks, "__block", "__chunk")
    zero = F.lit(0).cast("bigint")
    linked = F.aggregate("__words", zero, lambda n, word: n + F.bit_count(
        F.aggregate("__set", zero, lambda mask, t: mask.bitwiseOR(F.get(word, t)))))
    # Every cell has its masks. A left join passes them on for one set at a time, not for all that match at once.
    reach = (cells.join(masks, ["__block", "__chunk"], "left").select("__set", linked.alias("__n"))
             .groupBy("__set").agg(F.sum("__n").alias("reach")))
    return nodes.join(sets.join(reach, "__set"), "__id").select(
        *node, F.size("__targets").cast("bigint").alias("targets"), "reach")
