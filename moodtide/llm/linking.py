"""Build verified clusters from candidate buckets, without all-pairs comparison or a cap on bucket size.

1. Verify every member against one pivot. This resolves a bucket of simple near-duplicates of any size.
2. Regroup buckets that still contain several clusters (e.g. unrelated texts sharing a passage) by their members'
   rarest shingles. The positional filter of Xiao, Wang, Lin and Yu (WWW 2008) drops no similar pairs. Verify each
   member against two pivots from its largest new group: the one allowing the largest partner, and the smallest one.
3. Represent group members that share all their more frequent shingles (their tail) by the smallest such member. If two
   members are similar, each is also similar to the other's representative, as are the two representatives. Members are
   therefore only compared with representatives, which avoids pairing up all texts that share a long passage.
4. Verify each of those pairs that passes the filter and still spans two clusters. Pairs are generated with a tiled
   join, so that a group with many distinct tails is distributed across executors.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moodtide.functions.columns import with_column_no_pushdown
from moodtide.operators.graphs import connected_components, canonicalize_edge
from moodtide.operators.joins import tiled_join
from moodtide.workspace import Store, release_shuffles

# Widens the bounds so that rounding errors cannot drop a pair exactly at the threshold.
_TOLERANCE = 1e-6

# Merging this many remaining edges in a single task is faster than starting the shuffles for another iteration.
LAST_LINKS = 100_000


@dataclass(frozen=True)
class SimilarityLinker:
    """Links similar nodes using materialized ``bags`` (the ``units`` of each ``node``). All joins allow skew splitting."""

    bags: DataFrame
    threshold: float
    store: Store

    def classes(self, members: DataFrame) -> DataFrame:
        """Return ``node`` and ``component`` for linked nodes, given bucket members' ``key``, ``node`` and ``pivot``."""
        candidate_pairs = (
            members.filter(F.col("node") != F.col("pivot"))
            .groupBy("node")
            .agg(F.min("pivot"))
        )
        edges = self._verified(candidate_pairs)
        unresolved = self._in_mixed_groups(
            members.select("key", "node"), edges.toDF("node", "component")
        )
        unresolved = self.store(unresolved.select("node").distinct(), "unsettled")
        if unresolved.isEmpty():
            return connected_components(edges, LAST_LINKS)

        regrouped = self._by_rare_units(unresolved)
        release_shuffles(members.sparkSession)
        node_pivots = regrouped.groupBy("node").agg(
            F.max_by("pivots", F.struct("count", "key")).alias("pivots")
        )
        candidate_pairs = node_pivots.select(
            "node", F.explode(F.array_except("pivots", F.array("node")))
        )
        edges = edges.union(self._verified(candidate_pairs))
        components = connected_components(edges, LAST_LINKS)

        remaining_edges = self._verified(
            self._open_pairs(self._in_mixed_groups(regrouped, components))
        )
        return (
            components
            if remaining_edges.isEmpty()
            else connected_components(
                _build_star_edges(components).union(remaining_edges), LAST_LINKS
            )
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the node pairs (``a``, ``b``) whose exact weighted Jaccard similarity meets the threshold."""
        paired_bags = (
            pairs.toDF("a", "b")
            .join(self.bags.toDF("a", "ours"), "a")
            .join(self.bags.toDF("b", "theirs"), "b")
        )
        paired_bags = with_column_no_pushdown(
            paired_bags, "overlap", F.size(F.array_intersect("ours", "theirs"))
        )
        similarity = F.col("overlap") / (
            F.size("ours") + F.size("theirs") - F.col("overlap")
        )
        return self.store(
            paired_bags.filter(similarity >= self.threshold).select("a", "b"), "links"
        )

    def _in_mixed_groups(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Return members of multi-component groups, with their own ``component`` and the group's ``commonest`` one."""
        members = members.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        component_counts = members.groupBy("key", "component").count()
        groups = component_counts.groupBy("key").agg(
            F.max_by("component", "count").alias("commonest"), F.count("*").alias("n")
        )
        return members.join(
            self.store(groups.filter(F.col("n") > 1).drop("n"), "mixed-groups"), "key"
        )

    def _by_rare_units(self, nodes: DataFrame) -> DataFrame:
        """Group ``nodes`` by shared unit, so that every similar pair appears in the group of its rarest shared unit.

        The number of units remaining from that one on, in order of increasing frequency, bounds the overlap. This gives
        each member a maximum partner size (``reach``), and it is dropped from groups with no compatible size. A group
        is skipped if all its members also share the next ``rarer`` unit, since that unit's group already covers them.
        """
        bags = self.store(self.bags.join(nodes, "node", "left_semi"), "unsettled-bags")
        node_units = bags.select("node", F.size("units").alias("size"), "units")
        node_units = node_units.select("node", "size", F.explode("units").alias("key"))
        shared_units = self.store(
            node_units.groupBy("key").count().filter(F.col("count") > 1), "shared-units"
        )

        frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "key")
        ranked = node_units.join(shared_units, "key").select(
            *node_units.columns,
            (F.row_number().over(frequency_window) + _TOLERANCE).alias("remaining"),
            F.bit_xor(F.xxhash64("key"))
            .over(frequency_window.rowsBetween(Window.unboundedPreceding, 0))
            .alias("tail"),
            F.coalesce(F.lead("key").over(frequency_window), "node").alias("rarer"),
        )
        max_partner_size = F.col("remaining") * (1 + 1 / self.threshold) - F.col("size")
        prefix_units = ranked.filter(
            F.col("remaining") >= self.threshold * F.col("size")
        )
        prefix_units = self.store(
            prefix_units.withColumn("reach", max_partner_size).drop("remaining"),
            "rare-units",
        )

        groups = prefix_units.groupBy("key").agg(
            F.max(F.struct("reach", "node")).alias("centre"),
            F.min(F.struct("size", "node")).alias("least"),
            F.count("*").alias("count"),
            (F.min("rarer") < F.max("rarer")).alias("is_new"),
        )
        groups = groups.filter(
            F.col("is_new") & (F.col("least.size") <= F.col("centre.reach"))
        )
        within_size_bounds = (F.col("size") <= F.col("centre.reach")) & (
            F.col("least.size") <= F.col("reach")
        )
        members = prefix_units.join(self.store(groups, "unit-groups"), "key").filter(
            within_size_bounds
        )
        pivots = F.array("centre.node", "least.node").alias("pivots")
        return self.store(
            members.select(*prefix_units.columns, "count", pivots), "regrouped"
        )

    def _open_pairs(self, members: DataFrame) -> DataFrame:
        """Pair members with representatives of other components, keeping the pairs that pass the positional filter.

        A group's most frequent component is only joined to representatives outside it, so it never pairs with itself.
        """
        members = members.withColumn("inside", F.col("component") == F.col("commonest"))
        members = self.store(
            members.drop("count", "pivots", "commonest"), "mixed-members"
        )
        smallest_member = F.min(
            F.struct("size", "node", "component", "reach", "rarer", "inside")
        ).alias("other")
        join_flags = F.when(F.col("other.inside"), F.lit([False])).otherwise(
            F.lit([False, True])
        )
        representatives = (
            members.groupBy("key", "tail")
            .agg(smallest_member)
            .select("key", "other", F.explode(join_flags).alias("inside"))
        )
        pairs = tiled_join(
            members,
            self.store(representatives, "representatives"),
            ["key", "inside"],
            self.store,
        ).filter(
            (F.col("component") != F.col("other.component"))
            & (F.col("rarer") != F.col("other.rarer"))
            & (F.col("size") <= F.col("other.reach"))
            & (F.col("other.size") <= F.col("reach"))
        )
        return pairs.select(*canonicalize_edge("node", "other.node")).distinct()


def _build_star_edges(components: DataFrame) -> DataFrame:
    """Return an edge from each node directly to its component's root. These contract faster than the original edges."""
    return components.filter(F.col("node") != F.col("component")).toDF("a", "b")
