"""Exact connected components of the shingle set similarity graph over near-duplicate candidates.

The in-memory and join-based implementations both use prefix filtering (Xiao, Wang, Lin and Yu, WWW 2008): with
shingles sorted by ascending frequency, two similar sets must share a shingle in their prefixes. Both skip pairs of
documents that are already known to be connected.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    log,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelyard.llm.batches import (
    lengths_to_offsets,
    expand_ranges,
    split_batches,
    to_utf8_bytes,
)
from reelyard.llm.hyperminhash import ShingleSets, shingle_sets
from reelyard.operators.components import connected_components
from reelyard.operators.frames import materialize_as_table, alias_columns
from reelyard.operators.skew import HotKeys, shuffled_join

SHINGLES_PER_BLOCK = 1_000_000

Counts = np.ndarray | Column


class SimilarityRule(NamedTuple):
    """Two texts are linked if their sets of `words`-word shingles have a Jaccard similarity of `percent` or more."""

    words: int = 5
    percent: int = 80

    def holds(self, shared: Counts, size: Counts, other_size: Counts) -> Counts:
        return 100 * shared >= self.percent * (size + other_size - shared)


def label_components(
    num_nodes: int, linked: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Label each node with its component's lowest index. `linked(node, unvisited)` returns neighbours within a mask."""
    labels = np.arange(num_nodes)
    unvisited = np.ones(num_nodes, bool)
    remaining = num_nodes
    for root in range(num_nodes):
        if not unvisited[root]:
            continue
        unvisited[root], remaining, frontier = False, remaining - 1, [root]
        while frontier and remaining:
            neighbours = linked(frontier.pop(), unvisited)
            labels[neighbours], unvisited[neighbours], remaining = (
                root,
                False,
                remaining - len(neighbours),
            )
            frontier.extend(neighbours.tolist())
    return labels


def components_in_memory(sets: ShingleSets, rule: SimilarityRule) -> np.ndarray:
    """Return component labels for non-empty sets that fit in a single task's memory."""
    sizes, set_ids = sets.sizes, sets.owners
    _, shingles, frequencies = np.unique(
        sets.hashes, return_inverse=True, return_counts=True
    )
    shingles = shingles[np.lexsort((frequencies[shingles], set_ids))]
    remaining = sets.offsets[set_ids + 1] - np.arange(len(shingles))
    in_prefix = (100 * remaining >= rule.percent * sizes[set_ids]) & (
        frequencies[shingles] > 1
    )

    postings = set_ids[in_prefix][np.argsort(shingles[in_prefix])]
    posting_counts = np.bincount(shingles[in_prefix], minlength=len(frequencies))
    posting_offsets = lengths_to_offsets(posting_counts)
    marked_by = np.full(len(frequencies), -1)

    def find_neighbours(node: int, unvisited: np.ndarray) -> np.ndarray:
        node_slice = slice(sets.offsets[node], sets.offsets[node + 1])
        prefix = shingles[node_slice][in_prefix[node_slice]]
        candidates = postings[
            expand_ranges(posting_offsets[prefix], posting_counts[prefix])
        ]
        candidates = np.flatnonzero(np.bincount(candidates[unvisited[candidates]]))
        marked_by[shingles[node_slice]] = node
        shared = _count_marked(
            marked_by, node, shingles, sets.offsets[candidates], sizes[candidates]
        )
        return candidates[rule.holds(shared, sizes[node], sizes[candidates])]

    return label_components(len(sizes), find_neighbours)


def components_by_joins(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return (node, component) for the linked rows of a (node, text) DataFrame of any size.

    The first pass compares each set with one pivot per prefix shingle, which connects a group of near duplicates at
    linear cost. The second pass only pairs sets that are still in different components.
    """

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes, offsets = shingle_sets(to_utf8_bytes(batch["text"]), rule.words)
            shingle_lists = pa.ListArray.from_arrays(offsets, hashes.view(np.int64))
            yield pa.record_batch({"node": batch["node"], "shingles": shingle_lists})

    sets = materialize_as_table(
        texts.mapInArrow(compute_shingles, "node long, shingles array<long>")
    )
    prefixes = materialize_as_table(_prefixes(sets, rule))
    hot_shingles = HotKeys(prefixes, ["shingle"])
    pivots = prefixes.groupBy("shingle").agg(
        F.max(struct("typicality", "node", "size", "remaining")).alias("other")
    )
    prefixes = materialize_as_table(hot_shingles.join(prefixes, pivots, shuffle=True))
    edges = _confirmed(prefixes, sets, rule)

    labels = materialize_as_table(connected_components(edges))
    return connected_components(
        edges.union(
            _confirmed(_cross_component_pairs(prefixes, labels, rule), sets, rule)
        )
    )


def _prefixes(sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return each set's prefix shingles: those that could be the rarest one it shares with a similar set.

    `remaining` counts the shingles from that position on. `typicality` is the fraction of a set's shingles that occur
    in any other set, which is highest for the original in a group of near duplicates.
    """
    exploded = sets.select(
        "node",
        F.size("shingles").cast("long").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shared_shingles = exploded.groupBy("shingle").count().filter(col("count") > 1)
    node_window = Window.partitionBy("node")
    ranked = shuffled_join(exploded, shared_shingles, ["shingle"]).select(
        *exploded.columns,
        row_number()
        .over(node_window.orderBy(desc("count"), "shingle"))
        .cast("long")
        .alias("remaining"),
        (count("*").over(node_window) / col("size")).alias("typicality"),
    )
    return ranked.filter(100 * col("remaining") >= rule.percent * col("size"))


def _cross_component_pairs(
    prefixes: DataFrame, labels: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Pair sets in different components that share a prefix shingle, without joining within the pivot's component.

    A size filter skips candidates too large for a set's remaining shingles, so near misses of a group are cheap.
    """
    df = prefixes.withColumn("pivot", col("other.node")).drop("other")
    df = shuffled_join(df, labels.toDF("pivot", "home"), ["pivot"], "left")
    df = df.join(labels.hint("merge"), "node", "left")
    df = df.withColumn("component", coalesce("component", "node"))
    df = materialize_as_table(
        df.withColumn("at_home", col("component") == coalesce("home", "pivot"))
    )

    # The smaller set of a similar pair would also meet the threshold against a set of its own size.
    smaller_sets = df.filter(
        rule.holds(col("remaining"), col("size"), col("size"))
    ).select(
        "shingle",
        _size_class(col("size")).alias("size_class"),
        struct("node", "size", "remaining", "component").alias("other"),
        explode(when(col("at_home"), lit([False])).otherwise(lit([False, True]))).alias(
            "at_home"
        ),
    )
    min_size = col("size") * rule.percent / 100
    max_size = least(
        "size", col("remaining") * (100 + rule.percent) / rule.percent - col("size")
    )
    probes = df.withColumn(
        "size_class", explode(sequence(_size_class(min_size), _size_class(max_size)))
    )
    pairs = shuffled_join(probes, smaller_sets, ["shingle", "size_class", "at_home"])
    return pairs.filter(
        (col("component") != col("other.component"))
        & (col("size") >= col("other.size"))
    )


def _size_class(size: Column) -> Column:
    return floor(log(1.02, size))


def _confirmed(pairs: DataFrame, sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Verify candidate pairs on their full sets and return enough (node, other) edges to connect the similar ones.

    Sets are hash-partitioned into blocks. Each set is shuffled once per block containing its candidates, not per pair.
    """
    num_sets, num_shingles = sets.agg(count("*"), F.sum(F.size("shingles"))).first()
    num_blocks = num_shingles // SHINGLES_PER_BLOCK + 1

    def assign_block(node_col: str) -> Column:
        return pmod(xxhash64(node_col), num_blocks).alias("block")

    can_match = rule.holds(
        least("remaining", "other.remaining"), col("size"), col("other.size")
    )
    pairs = (
        pairs.filter(can_match)
        .select(*alias_columns(node=col("node"), other=col("other.node")))
        .filter("node != other")
    )
    probes = (
        pairs.distinct()
        .groupBy("node", assign_block("other"))
        .agg(collect_list("other").alias("others"))
    )
    probes = materialize_as_table(probes)
    hot_blocks = HotKeys(probes, ["block"], num_sets // num_blocks + 1)
    probe_side = hot_blocks.split(probes.join(sets.hint("merge"), "node")).groupBy(
        *hot_blocks.join_key
    )
    build_side = hot_blocks.copy(
        sets.select("*", assign_block("node")).toDF("other", "held", "block")
    ).groupBy(*hot_blocks.join_key)

    def verify_block(probe_table: pa.Table, build_table: pa.Table) -> pa.Table:
        return pa.table(
            list(_links_in_block(probe_table, build_table.sort_by("other"), rule).T),
            ["node", "other"],
        )

    return materialize_as_table(
        probe_side.cogroup(build_side).applyInArrow(
            verify_block, "node long, other long"
        )
    )


def _links_in_block(
    probe_table: pa.Table, build_table: pa.Table, rule: SimilarityRule
) -> np.ndarray:
    """Emit one edge from each probe set to each build-side component it matches, then merge those components."""
    ids = build_table["other"].to_numpy()
    build_sets = build_table["held"].combine_chunks()
    sizes, (vocabulary, shingles) = build_sets.value_lengths().to_numpy(), np.unique(
        build_sets.flatten(), return_inverse=True
    )
    offsets = lengths_to_offsets(sizes)
    marked_by = np.full(len(vocabulary), -1)
    labels = np.arange(len(ids))
    edges = []
    for i, (node, candidates, probe_set) in enumerate(
        zip(probe_table["node"], probe_table["others"], probe_table["shingles"])
    ):
        candidates = ids.searchsorted(candidates.values.to_numpy())
        probe_set = probe_set.values.to_numpy()
        positions = vocabulary.searchsorted(probe_set) % len(vocabulary)
        marked_by[positions[vocabulary[positions] == probe_set]] = i
        shared = _count_marked(
            marked_by, i, shingles, offsets[candidates], sizes[candidates]
        )
        matched_labels = np.unique(
            labels[candidates[rule.holds(shared, len(probe_set), sizes[candidates])]]
        )
        edges += [(node.as_py(), other) for other in ids[matched_labels]]
        if len(matched_labels) > 1:
            labels[np.isin(labels, matched_labels)] = matched_labels[0]
    return np.array(edges, np.int64).reshape(-1, 2)


def _count_marked(
    marked_by: np.ndarray,
    probe_id: int,
    shingles: np.ndarray,
    offsets: np.ndarray,
    sizes: np.ndarray,
) -> Counts:
    """Return each set's overlap with the probe set by counting its shingles marked with `probe_id`."""
    return np.add.reduceat(
        marked_by[shingles[expand_ranges(offsets, sizes)]] == probe_id,
        lengths_to_offsets(sizes)[:-1],
    )
