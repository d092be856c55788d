"""Near-duplicate document detection and removal with HyperMinHash.

1. Sketch every text in a single pass. Documents with identical shingle sets are collapsed into one node.
2. Bucket nodes by LSH band. Within a bucket, nodes whose collision-corrected similarity estimate is near or above
   the threshold form a candidate cluster. A bucket too large for one task becomes a single cluster unfiltered.
3. Reread only the candidates' texts, and split each cluster into its exact connected components using the full
   shingle sets: in memory if it fits in one task, otherwise with joins. No step enumerates all pairs in a group of
   duplicates.

Shingles are compared by 64-bit hashes. See `hyperminhash.MISS_RATE` for the probability that candidate generation
misses a matching pair.

Edge cases:
- A text that is null or has no words has an empty shingle set, matches nothing and is kept.
- Rows with the same doc_id are each evaluated on their own text.
- A null doc_id sorts last, so it is the component id only if the component has no other id.
- Empty input produces empty output.
- Extra columns pass through `drop_near_duplicates` unchanged.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from reelyard.llm.batches import split_batches, to_utf8_bytes
from reelyard.llm.hyperminhash import (
    BUCKETS,
    REGISTER_BYTES,
    SKETCH_BYTES,
    estimate_jaccard,
    estimate_lower_bound,
    undensified_registers,
    registers_per_band,
    shingle_sets,
    build_sketches,
)
from reelyard.llm.set_links import (
    SimilarityRule,
    components_by_joins,
    components_in_memory,
    label_components,
)
from reelyard.llm.tables import attach, join_to_texts, row_key
from reelyard.operators.components import connected_components
from reelyard.operators.frames import (
    prepare_for_python_tasks,
    materialize,
    materialize_as_table,
    materialize_with_metrics,
    alias_columns,
)

# Per-task size limits for a bucket or a cluster. Larger ones use the distributed path, with the same result.
SKETCHES_PER_TASK = 512
SHINGLES_PER_TASK = 1_500_000
# Fixed per-document overhead, in shingles, so that clusters of very short texts are also bounded.
_DOCUMENT_SHINGLES = 100


def find_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return one row per document: doc_id, n_shingles, component_id (the smallest id in its component) and kept."""
    digests, groups = _group_duplicates(docs, rule)
    doc_id = col("row_key.doc_id")
    component_id = coalesce("keeper", "row_key")["doc_id"]
    return attach(digests, groups, ["digest"], "left").select(
        doc_id,
        "n_shingles",
        *alias_columns(component_id=component_id, kept=doc_id.eqNullSafe(component_id)),
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Deduplicate `docs`, keeping exactly one copy of the row with the smallest id in each component."""
    digests, groups = _group_duplicates(docs, rule)
    grouped = attach(digests, groups, ["digest"]).groupBy("row_key")
    canonical_counts = grouped.agg(
        count_if(col("row_key") == col("keeper")).alias("keepers")
    )
    # Select the keys of non-canonical rows (keepers = 0) and of repeated canonical rows (keepers > 1).
    duplicates, metrics = materialize_with_metrics(
        canonical_counts.filter(col("keepers") != 1), most=F.max("keepers")
    )

    flagged = join_to_texts(
        docs.select(row_key(), struct("*").alias("document")), duplicates, "left"
    )
    deduplicated = flagged.filter(isnull("keepers"))
    if metrics["most"]:
        deduplicated = deduplicated.union(
            flagged.filter(col("keepers") > 1).dropDuplicates(["row_key"])
        )
    return deduplicated.select("document.*")


def _group_duplicates(
    docs: DataFrame, rule: SimilarityRule
) -> tuple[DataFrame, DataFrame]:
    """Return (row_key, digest, n_shingles) for all rows, and (digest, keeper) for sets with exact or near duplicates.

    `keeper` is the key of the component's canonical row.
    """
    texts = docs.select(row_key(), "text")
    sketches = materialize_as_table(_compute_sketches(texts, rule))

    sort_key = struct(isnull("row_key.doc_id").alias("unnamed"), "row_key")
    by_digest = sketches.filter(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "sketch"
    )
    nodes = by_digest.agg(*alias_columns(first=F.min(sort_key), copies=count("*")))
    nodes = materialize_as_table(
        nodes.withColumn("node", monotonically_increasing_id())
    )

    clusters = materialize(connected_components(_candidate_edges(nodes, rule)))
    labels = materialize(_verified_components(clusters, nodes, texts, rule))

    labelled = attach(
        nodes.select("node", "digest", "first", "copies"), labels, ["node"], "left"
    )
    members = labelled.filter(isnotnull("component") | (col("copies") > 1))
    members = members.withColumn("component", coalesce("component", "node"))
    canonical_keys = materialize(
        members.groupBy("component").agg(F.min("first")["row_key"].alias("keeper"))
    )
    groups = materialize(
        attach(members, canonical_keys, ["component"]).select("digest", "keeper")
    )
    return sketches.drop("sketch"), groups


def _compute_sketches(texts: DataFrame, rule: SimilarityRule) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            sets = shingle_sets(to_utf8_bytes(batch["text"]), rule.words)
            digests = list(map(xxhash.xxh3_128_digest, sets.each()))
            sketches = list(map(bytes, build_sketches(sets)))
            yield pa.record_batch(
                {
                    "row_key": batch["row_key"],
                    "n_shingles": sets.sizes,
                    "digest": digests,
                    "sketch": sketches,
                }
            )

    key_type = texts.schema["row_key"].dataType.simpleString()
    schema = f"row_key {key_type}, n_shingles long, digest binary, sketch binary"
    return prepare_for_python_tasks(texts).mapInArrow(sketch_batches, schema)


def _candidate_edges(nodes: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return (node, other) edges connecting all candidate duplicates, with at most one edge per node and band."""
    band_bytes = registers_per_band(rule.percent / 100) * REGISTER_BYTES
    band_starts = list(range(1, BUCKETS * REGISTER_BYTES - band_bytes + 2, band_bytes))
    bands = nodes.select("node", "sketch", explode(lit(band_starts)).alias("start"))
    bands = bands.select(
        "node",
        xxhash64("start", substring("sketch", col("start"), band_bytes)).alias(
            "bucket"
        ),
    )

    bucket_sizes = bands.groupBy("bucket").agg(
        *alias_columns(other=F.min("node"), members=count("*"))
    )
    large_buckets = materialize(
        bucket_sizes.filter(col("members") > SKETCHES_PER_TASK).drop("members")
    )
    large_bucket_edges = attach(bands, large_buckets, ["bucket"]).select(
        "node", "other"
    )

    small_buckets = attach(bands, large_buckets, ["bucket"], "left_anti").groupBy(
        "bucket"
    )
    node_lists = small_buckets.agg(
        sort_array(collect_list("node")).alias("nodes")
    ).filter(size("nodes") > 1)
    # Near-duplicates collide in most bands, so deduplicate the node lists to process each only once.
    group_key = struct(col("nodes")[0], xxhash64("nodes")).alias("group")
    members = materialize(
        node_lists.select("nodes")
        .distinct()
        .select(group_key, explode("nodes").alias("node"))
    )
    sketches = attach(nodes.select("node", "n_shingles", "sketch"), members, ["node"])
    return large_bucket_edges.union(
        _label_groups(sketches, partial(_label_by_estimate, rule))
    )


def _verified_components(
    clusters: DataFrame, nodes: DataFrame, texts: DataFrame, rule: SimilarityRule
) -> DataFrame:
    candidates = attach(
        nodes.select("node", "first.row_key", "n_shingles"),
        clusters.toDF("node", "group"),
        ["node"],
    )
    sizes = candidates.groupBy("group").agg(
        F.sum(col("n_shingles") + _DOCUMENT_SHINGLES).alias("weight")
    )
    oversized, metrics = materialize_with_metrics(
        sizes.filter(col("weight") > SHINGLES_PER_TASK), large=count("*")
    )
    candidates = materialize(attach(candidates, oversized, ["group"], "left"))

    def get_texts(subset: DataFrame) -> DataFrame:
        return (
            join_to_texts(texts, subset.select("row_key", "group", "node"))
            .drop("row_key")
            .distinct()
        )

    labels = _label_groups(
        get_texts(candidates.filter(isnull("weight"))), partial(_label_exactly, rule)
    )
    if metrics["large"]:
        return labels.union(
            components_by_joins(get_texts(candidates.filter(isnotnull("weight"))), rule)
        )
    return labels


def _label_groups(
    members: DataFrame, label: Callable[[pa.StructArray], np.ndarray]
) -> DataFrame:
    """Apply `label` to each `group` and return (node, component) rows, excluding singleton components.

    Each group is collected in one task, so its size must be bounded.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, components = [], []
            for group in batch["members"]:
                node_ids = group.values.field("node").to_numpy()
                labels = label(group.values)
                non_singleton = np.bincount(labels)[labels] > 1
                nodes.append(node_ids[non_singleton])
                components.append(node_ids[labels[non_singleton]])
            yield pa.record_batch(
                {"node": np.concatenate(nodes), "component": np.concatenate(components)}
            )

    # Sort so that component ids are deterministic across task retries.
    sorted_members = sort_array(
        collect_list(struct("node", *members.drop("group", "node").columns))
    )
    groups = (
        members.groupBy("group").agg(sorted_members.alias("members")).select("members")
    )
    return groups.mapInArrow(label_batches, "node long, component long")


def _label_by_estimate(rule: SimilarityRule, members: pa.StructArray) -> np.ndarray:
    sketches = np.frombuffer(
        b"".join(members.field("sketch").to_pylist()), np.uint8
    ).reshape(-1, SKETCH_BYTES)
    registers = undensified_registers(sketches)
    sizes = members.field("n_shingles").to_numpy()
    lower_bound = estimate_lower_bound(rule.percent / 100)

    def find_neighbours(node: int, unvisited: np.ndarray) -> np.ndarray:
        others = np.flatnonzero(unvisited)
        return others[
            estimate_jaccard(
                registers[node], sizes[node], registers[others], sizes[others]
            )
            >= lower_bound
        ]

    return label_components(len(members), find_neighbours)


def _label_exactly(rule: SimilarityRule, members: pa.StructArray) -> np.ndarray:
    return components_in_memory(
        shingle_sets(to_utf8_bytes(members.field("text")), rule.words), rule
    )
