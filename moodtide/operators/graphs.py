"""Iterative graph algorithms implemented with joins and aggregations.

Every iteration is checkpointed to shared storage, so lineage stays short and a lost executor costs at most one
iteration. Adjacency lists are never collected into one row, and no join sends a high-degree node to a single task.
"""

from collections.abc import Collection, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from moodtide.functions.columns import sum_columns
from moodtide.operators.joins import is_key_in, hot_key_threshold, lookup_join
from moodtide.workspace import (
    IterationCheckpoints,
    Store,
    cached,
    materialize,
    temporary_tables,
)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Return each ``node``'s PageRank ``score`` and ``in_links``, given distinct ``source`` to ``target`` edges.

    Uses power iteration. Dangling nodes distribute their score across all nodes, so every score is a common ``base``
    plus the contributions of incoming edges. Only the contributions are stored: ``base`` can be derived because the
    scores sum to 1.
    """
    edges = materialize(edges, "links")
    endpoints = edges.select(
        F.posexplode(F.array("source", "target")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum(1 - F.col("end")).alias("out_links"), F.sum("end").alias("in_links")
    )
    # Numeric IDs are much cheaper join keys than names. Materializing them keeps the generated IDs stable.
    nodes = materialize(
        degrees.withColumn("number", F.monotonically_increasing_id()), "nodes"
    )
    node_count, edge_count = nodes.agg(F.count("*"), F.sum("in_links")).first()
    if not node_count:
        return nodes.select("node", F.lit(0.0).alias("score"), "in_links")

    is_hub = F.col("out_links") + F.col("in_links") >= hot_key_threshold(2 * edge_count)
    hubs = dict(nodes.filter(is_hub).select("node", "number").collect())
    sources = nodes.select(F.col("node").alias("source"), "number", "out_links")
    targets = nodes.select(
        F.col("node").alias("target"), F.col("number").alias("receiver")
    )
    indexed_edges = lookup_join(
        lookup_join(edges, sources, "source", hot=hubs), targets, "target", hot=hubs
    )
    indexed_edges = materialize(
        indexed_edges.select("number", "receiver", "out_links"), "numbered-links"
    )

    surplus, base = _propagate_scores(
        indexed_edges, hubs.values(), node_count, iterations, damping
    )
    score = base * (1 + F.coalesce("surplus", F.lit(0.0)))
    return nodes.join(surplus, "number", "left").select(
        "node", score.alias("score"), "in_links"
    )


def connected_components(edges: DataFrame, last_edges: int = 0) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by an arbitrary member.

    ``edges`` must be materialized, with endpoints ``a`` and ``b`` and no self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node picks a representative, the
    first among itself and its neighbours in a new random order, and the representatives become the nodes of the next
    iteration. The graph shrinks by a constant factor on average, so even a long chain takes a logarithmic number of
    iterations. In alternate iterations a node cannot pick itself, which collapses a star at once instead of halving it.

    Most iterations are spent on the last few edges. Once contraction leaves at most ``last_edges``, a single task
    finishes them with union-find.
    """
    with temporary_tables(edges.sparkSession) as store:
        mappings = []
        while not mappings or edges.count() > last_edges:
            mapping, edges = _contract(edges, len(mappings), store)
            mappings.append(mapping)
        if not edges.isEmpty():
            mappings.append(
                store(
                    edges.repartition(1).mapInArrow(_union_find, mapping.schema),
                    "last-components",
                )
            )

        components = mappings.pop()
        for mapping in reversed(mappings):
            resolved = mapping.join(
                components.toDF("component", "final"), "component", "left"
            )
            components = resolved.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return materialize(components, "components")


def canonicalize_edge(source: str, target: str) -> tuple[Column, Column]:
    """Return an edge's endpoints in sorted order as ``a`` and ``b``, regardless of its direction."""
    return F.least(source, target).alias("a"), F.greatest(source, target).alias("b")


def find_roots(children: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``depth`` for a materialized table with one ``parent`` per ``node``.

    A parent without a row of its own is a root. Nodes that never reach a root because of a cycle get nulls.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor, so the distance
    covered doubles and a chain of n nodes takes log2(n) iterations. Depths are contiguous, so once an iteration
    resolves no new nodes, all remaining nodes are in a cycle or descend from one.
    """
    pending = children.select(
        "node",
        F.col("parent").alias("ancestor"),
        F.lit(1).cast("bigint").alias("depth"),
    )
    pending = pending.withColumn("at_root", F.lit(False))
    resolved = []
    while True:
        lookup = reduce(DataFrame.unionByName, resolved, pending).toDF(
            "ancestor", "further", "steps", "ends_at_root"
        )
        updated = lookup_join(pending, lookup, "ancestor", "left").select(
            "node",
            F.coalesce("further", "ancestor").alias("ancestor"),
            (F.col("depth") + F.coalesce("steps", F.lit(0))).alias("depth"),
            F.coalesce("ends_at_root", F.lit(True)).alias("at_root"),
        )
        progress = Observation()
        updated = updated.observe(
            progress,
            F.count_if("at_root").alias("arrived"),
            F.count("*").alias("nodes"),
        )
        updated = materialize(updated, "ancestors")
        if progress.get["arrived"] in (0, progress.get["nodes"]):
            break
        resolved.append(updated.filter("at_root"))
        pending = updated.filter(~F.col("at_root"))

    at_root = F.col("at_root")
    return reduce(DataFrame.unionByName, resolved, updated).select(
        "node",
        F.when(at_root, F.col("ancestor")).alias("root"),
        F.when(at_root, F.col("depth")).alias("depth"),
    )


def _propagate_scores(
    edges: DataFrame,
    hub_ids: Collection[int],
    node_count: int,
    iterations: int,
    damping: float,
) -> tuple[DataFrame, float]:
    """Run the PageRank iterations and return the final ``surplus`` per node ID (``number``) and the base score.

    ``surplus`` is the score above the common base, as a multiple of that base. In these units the join and the
    aggregation generate the same code in every iteration, so they are compiled only once.
    """
    checkpoints = IterationCheckpoints("scores")
    is_hub = is_key_in("number", hub_ids)
    surplus = edges.select("number", F.lit(0.0).alias("surplus")).limit(0)
    base = 1 / node_count
    contrib_sum = F.sum(
        (1 + F.coalesce("surplus", F.lit(0.0))) / F.col("out_links")
    ).alias("shares")
    # Cache the edges partitioned and sorted by source, so that each iteration shuffles scores but not edges.
    with cached(
        edges.filter(~is_hub).repartition("number").sortWithinPartitions("number")
    ) as non_hub_edges:
        for _ in range(iterations):
            outgoing = non_hub_edges.join(surplus.hint("merge"), "number", "left")
            if hub_ids:
                hub_surplus = F.broadcast(
                    surplus.filter(is_hub)
                )  # At most MAX_HOT_KEYS rows.
                outgoing = outgoing.unionByName(
                    edges.filter(is_hub).join(hub_surplus, "number", "left")
                )
            incoming, totals = (
                outgoing.groupBy(F.col("receiver").alias("number")).agg(contrib_sum),
                Observation(),
            )
            incoming = checkpoints.store(
                incoming.observe(totals, *sum_columns("shares"))
            )
            damped_base = damping * base
            base = (1 - damped_base * totals.get["shares"]) / node_count
            surplus = incoming.select(
                "number", (F.col("shares") * (damped_base / base)).alias("surplus")
            )
    return surplus, base


def _contract(edges: DataFrame, seed: int, store: Store) -> tuple[DataFrame, DataFrame]:
    """Contract the graph once, returning the ``node`` to ``component`` mapping and the edges between components."""
    ranks = [
        F.struct(F.xxhash64(F.lit(seed), side).alias("draw"), F.col(side).alias("end"))
        for side in "ab"
    ]
    candidate_ranks = [F.least(*ranks)] * 2 if seed % 2 else ranks[::-1]
    pairs = [
        F.struct(F.col(side).alias("node"), rank.alias("first"))
        for side, rank in zip("ab", candidate_ranks)
    ]
    candidates = edges.select(F.inline(F.array(*pairs)))
    mapping = store(
        candidates.groupBy("node").agg(F.min("first")["end"].alias("component")),
        "contraction",
    )
    for side in "ab":
        edges = (
            edges.join(mapping.toDF(side, "component"), side)
            .drop(side)
            .withColumnRenamed("component", side)
        )
    cross_edges = edges.filter(F.col("a") != F.col("b")).select(
        *canonicalize_edge("a", "b")
    )
    return mapping, store(cross_edges.distinct(), "contracted-edges")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each ``node`` to its ``component`` using union by size. The edge set must be small and non-empty."""
    edges = pa.Table.from_batches(batches)
    components = {}
    for edge in zip(edges["a"].to_pylist(), edges["b"].to_pylist()):
        smaller, larger = sorted(
            (components.setdefault(node, [node]) for node in edge), key=len
        )
        if smaller is not larger:
            larger.extend(smaller)
            components.update(dict.fromkeys(smaller, larger))
    columns = list(components), [members[0] for members in components.values()]
    yield pa.record_batch(
        [pa.array(column, edges["a"].type) for column in columns], ["node", "component"]
    )
