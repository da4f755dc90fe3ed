"""Algorithms on bipartite group-member graphs that avoid generating all pairs of a member's groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    inline,
    least,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tidemill.operators.joins import lookup_join, shuffle_lookup_join
from tidemill.storage import ScratchTables, materialize

_ITERATIONS_PER_CHECKPOINT = 3


def connected_groups(
    memberships: DataFrame, group_col: str, member_col: str
) -> DataFrame:
    """Return ``(group_col, component)`` for every group that shares a member with another.

    Two groups are in the same component if and only if a path of shared members connects them.
    Linking each of a member's groups to the one with the lowest ID is equivalent to linking all pairs.
    """
    hubs = memberships.groupBy(member_col).agg(
        F.min(group_col).alias("hub"), F.max(group_col).alias("top")
    )
    edges = lookup_join(memberships, hubs.where(col("hub") < col("top")), [member_col])
    return connected_components(edges, group_col, "hub").toDF(group_col, "component")


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return ``(node, component)`` for every linked node, using the lowest reachable node as the ID.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020). Each step merges nodes with
    neighbours, which shrinks the graph by a constant factor regardless of topology, so even a long
    chain takes a logarithmic number of steps. Contraction repeats until no edges remain.
    """
    with ScratchTables() as scratch:
        label_mappings: list[DataFrame] = []
        edges = scratch.table(_distinct_edges(pairs, src_col, dst_col), "links")
        while not label_mappings or not edges.isEmpty():
            mapping = scratch.table(
                _compute_contraction_labels(edges, step=len(label_mappings)), "names"
            )
            relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
                mapping.toDF("b", "new_b"), "b"
            )
            edges = scratch.table(
                _distinct_edges(relabelled, "new_a", "new_b"), "links"
            )
            label_mappings.append(mapping)

        labels = label_mappings.pop()
        for mapping in reversed(label_mappings):
            resolved = lookup_join(
                mapping, labels.toDF("label", "final"), ["label"], "left"
            )
            labels = resolved.select("node", coalesce("final", "label").alias("label"))
        labels = scratch.table(labels, "labels")
        component_ids = labels.groupBy("label").agg(F.min("node").alias("component"))
        return materialize(
            lookup_join(labels, component_ids, ["label"]).drop("label"), "components"
        )


def _distinct_edges(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return distinct undirected edges ``(a, b)``, excluding self-loops."""
    edges = pairs.where(col(src_col) != col(dst_col))
    return edges.select(
        least(src_col, dst_col).alias("a"), greatest(src_col, dst_col).alias("b")
    ).distinct()


def _compute_contraction_labels(edges: DataFrame, step: int) -> DataFrame:
    """Return ``(node, label)``, mapping each node to its neighbour with the lowest hash.

    In odd steps a node counts as its own neighbour. In even steps it does not, so that all
    leaves of a star merge at once.
    """

    def hash_node(node_col: str) -> Column:
        return xxhash64(lit(step), node_col)

    def build_candidate(node_col: str, neighbour_col: str) -> Column:
        label = col(neighbour_col)
        if step % 2:
            label = when(
                hash_node(node_col) < hash_node(neighbour_col), col(node_col)
            ).otherwise(label)
        return struct(col(node_col).alias("node"), label.alias("label"))

    candidates = edges.select(
        inline(array(build_candidate("a", "b"), build_candidate("b", "a")))
    )
    return candidates.groupBy("node").agg(
        min_by("label", hash_node("label")).alias("label")
    )


def compute_group_pagerank(
    memberships: DataFrame,
    group_col: str,
    member_col: str,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Run PageRank on the group-member graph and return ``(group_col, members, influence)``.

    In each iteration, every group splits its score evenly among its members, and every member
    splits the total it received evenly among its groups. ``memberships`` must be distinct.
    """
    with ScratchTables() as scratch:
        edges = scratch.table(
            _weighted_edges(memberships, group_col, member_col, scratch), "edges"
        )
        group_sizes = edges.select(group_col, "members").distinct()
        uniform_score = 1 / max(group_sizes.count(), 1)
        scores = group_sizes.withColumn("influence", lit(uniform_score))

        member_score = F.sum(col("influence") * col("share")).alias("received")
        group_score = F.sum(col("received") / col("groups"))
        influence = ((1 - damping) * uniform_score + damping * group_score).alias(
            "influence"
        )
        for iteration in range(1, iterations + 1):
            to_members = shuffle_lookup_join(edges, scores.drop("members"), [group_col])
            to_groups = shuffle_lookup_join(
                edges, to_members.groupBy(member_col).agg(member_score), [member_col]
            )
            scores = to_groups.groupBy(group_col, "members").agg(influence)
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
                scores = scratch.table(scores, "scores")
        return materialize(scores, "scores")


def _weighted_edges(
    memberships: DataFrame, group_col: str, member_col: str, scratch: ScratchTables
) -> DataFrame:
    """Build edges with group size (``members``), member degree (``groups``) and weight (``share``).

    Members that belong to only one group are equivalent, so they collapse into one edge per group.
    """
    member_degrees = memberships.groupBy(member_col).agg(count("*").alias("groups"))
    merged = scratch.table(
        shuffle_lookup_join(memberships, member_degrees, [member_col])
        .groupBy(
            group_col,
            "groups",
            when(col("groups") > 1, col(member_col)).alias("shared"),
        )
        .agg(F.min(member_col).alias(member_col), count("*").alias("weight"))
    )
    group_sizes = merged.groupBy(group_col).agg(F.sum("weight").alias("members"))
    share = (col("weight") / col("members")).alias("share")
    return shuffle_lookup_join(merged, group_sizes, [group_col]).select(
        group_col, member_col, "members", "groups", share
    )


def count_members_per_tag(
    tags: DataFrame,
    memberships: DataFrame,
    group_col: str,
    tag_col: str,
    member_col: str,
) -> DataFrame:
    """Return ``(tag_col, members)`` rows that sum to the distinct member count of each tag's groups.

    Joining tags to memberships would fan out on large groups. Instead, each member is counted in
    its primary group (``home``), the one with the most tags, and only its other memberships are
    joined to tags. Both inputs must be distinct. A null tag is treated like any other tag.
    """
    tags = tags.select(group_col, tag_col)
    memberships = memberships.select(group_col, member_col)
    tag_counts = tags.groupBy(group_col).agg(count("*").alias("breadth"))
    tagged = lookup_join(memberships, tag_counts, [group_col])
    primary_groups = tagged.groupBy(member_col).agg(
        F.max(struct("breadth", group_col))[group_col].alias("home")
    )
    primary_counts = primary_groups.groupBy(col("home").alias(group_col)).agg(
        count("*").alias("members")
    )

    is_counted = (col("home") == col("known_group")) & col(tag_col).eqNullSafe(
        col("known_tag")
    )
    secondary_counts = (
        lookup_join(tagged, primary_groups, [member_col])
        .where(col(group_col) != col("home"))
        .join(tags, group_col)
        .join(tags.toDF("known_group", "known_tag"), is_counted, "anti")
        .groupBy(tag_col)
        .agg(count_distinct(member_col).alias("members"))
    )
    return (
        lookup_join(tags, primary_counts, [group_col])
        .drop(group_col)
        .unionByName(secondary_counts)
    )
