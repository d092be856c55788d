"""Sharding by balanced label propagation (Ugander and Backstrom, WSDM 2013), using only DataFrame operations.

Linked documents start in random shards. Each round proposes moving them to the shard that holds most of their
neighbours, and accepts the highest-gain moves up to each shard's quota. Unlinked documents don't affect the edge
cut, so they are assigned last to balance the shard sizes.

Edge cases: a null text is treated as empty (size 1, checksum 0); linked rows with the same doc_id move together, and
each gets its own slot; a row with a null doc_id has no links; self-links and links to null or unknown ids are
ignored; ties are broken by a seeded hash; empty input gives empty output; extra columns are ignored.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    crc32,
    greatest,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    max_by,
    md5,
    pmod,
    struct,
    unhex,
    when,
    xxhash64,
)

from reelyard.llm.tables import attach, shuffle_partitions
from reelyard.operators.frames import (
    symmetrize_pairs,
    materialize,
    materialize_as_table,
    materialize_with_metrics,
    alias_columns,
)
from reelyard.operators.ordered import sum_before
from reelyard.operators.skew import HotKeys

SEED = 17
# A document is a hot key if its link count exceeds both this minimum and the average per shuffle partition.
MIN_HUB_LINKS = 100


def equal_text_links(docs: DataFrame) -> DataFrame:
    """Return (doc_id, other) links from each exact duplicate to the lowest id with its text. Null counts as empty."""
    digest = unhex(md5(coalesce("text", lit("")))).alias("digest")
    digests = materialize_as_table(docs.select("doc_id", digest))
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("other"), F.count("*").alias("members")
    )
    canonical_ids = materialize(groups.filter(col("members") > 1).drop("members"))
    return attach(digests, canonical_ids, ["digest"]).select("doc_id", "other")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    shards: int = 16,
    slack: float = 0.01,
    max_rounds: int = 12,
) -> DataFrame:
    """Return one row per document: doc_id, size (UTF-8 bytes plus a separator), text_crc32, shard and 0-based slot.

    `links` holds undirected pairs (doc_id, other). No shard exceeds the mean size by more than `slack` plus one
    document, so a connected component larger than a shard is split. Propagation stops when no move is possible, or
    after `max_rounds`; every document is assigned either way.
    """
    doc_stats = materialize_as_table(
        docs.select("doc_id", *_size_and_checksum_columns())
    )
    total_size, mean_size = doc_stats.agg(F.sum("size"), avg("size")).fillna(0).first()
    capacity = total_size / shards * (1 + slack)

    edges = symmetrize_pairs(links.select("doc_id", "other"), "doc_id", "other").filter(
        col("doc_id") != col("other")
    )
    nodes, shard_sizes = _propagate_labels(
        doc_stats, materialize(edges.distinct()), shards, capacity, max_rounds
    )
    if max(shard_sizes) > capacity:
        with_offsets = sum_before(nodes, ["shard"], ["doc_id"], earlier=col("size"))
        nodes = materialize(
            with_offsets.filter(col("earlier") + col("size") <= capacity)
        )
        shard_sizes = _shard_sizes(nodes, shards)

    doc_stats = attach(doc_stats, nodes.select("doc_id", "shard"), ["doc_id"], "left")
    unassigned = doc_stats.filter(isnull("shard"))
    # Assign small documents last to correct the imbalance left by the large ones.
    large_docs = materialize(
        _balance_shards(unassigned.filter(col("size") > mean_size), shard_sizes)
    )
    shard_sizes = [
        current + added
        for current, added in zip(shard_sizes, _shard_sizes(large_docs, shards))
    ]
    small_docs = _balance_shards(
        unassigned.filter(col("size") <= mean_size), shard_sizes
    )
    assigned = (
        doc_stats.filter(isnotnull("shard"))
        .unionByName(large_docs)
        .unionByName(small_docs)
    )
    return sum_before(assigned, ["shard"], ["doc_id", "text_crc32"], slot=lit(1))


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write (doc_id, text, slot) to a new Parquet directory, partitioned by shard and sorted by slot."""
    join_key = struct("doc_id", "size", "text_crc32").alias("key")
    texts = (
        docs.select("doc_id", "text", *_size_and_checksum_columns())
        .select(join_key, "text")
        .distinct()
    )
    joined = attach(
        assignment.select(join_key, "doc_id", "shard", "slot"),
        materialize_as_table(texts),
        ["key"],
    )
    ordered = (
        joined.drop("key")
        .repartitionByRange("shard", "slot")
        .sortWithinPartitions("shard", "slot")
    )
    ordered.write.partitionBy("shard").parquet(path)


def _size_and_checksum_columns() -> list[Column]:
    text_bytes = coalesce("text", lit("")).cast("binary")
    return alias_columns(
        size=length(text_bytes).cast("long") + 1, text_crc32=crc32(text_bytes)
    )


def _seeded_hash(*columns: Column | str) -> Column:
    return xxhash64(lit(SEED), *columns)


def _shard_sizes(df: DataFrame, shards: int) -> list[int]:
    size_by_shard = dict(df.groupBy("shard").sum("size").collect())
    return [size_by_shard.get(shard, 0) for shard in range(shards)]


def _propagate_labels(
    doc_stats: DataFrame,
    edges: DataFrame,
    shards: int,
    capacity: float,
    max_rounds: int,
) -> tuple[DataFrame, list[int]]:
    """Return (doc_id, size, shard) for the linked documents, and their total bytes per shard."""
    hot_keys = HotKeys(
        edges,
        ["doc_id"],
        max(edges.count() // shuffle_partitions(edges), MIN_HUB_LINKS),
    )
    doc_sizes = doc_stats.groupBy("doc_id").agg(F.sum("size").alias("size"))
    linked_docs = doc_sizes.join(edges.select("doc_id").distinct(), "doc_id")
    nodes = materialize_as_table(
        linked_docs.withColumn(
            "shard", pmod(_seeded_hash("doc_id"), shards).cast("int")
        )
    )
    shard_sizes = _shard_sizes(nodes, shards)
    for round_number in range(max_rounds):
        proposals, metrics = materialize_with_metrics(
            _propose_moves(nodes, edges, hot_keys, round_number), wishes=F.count("*")
        )
        if not metrics["wishes"]:
            break
        moves = _apply_move_quotas(
            materialize(_resolve_move_conflicts(proposals, edges, hot_keys)),
            [capacity - size for size in shard_sizes],
        )
        if moves.isEmpty():
            break
        with_moves = attach(nodes, moves.select("doc_id", "wanted"), ["doc_id"], "left")
        nodes = materialize_as_table(
            with_moves.select(
                "doc_id", "size", coalesce("wanted", "shard").alias("shard")
            )
        )
        shard_sizes = _shard_sizes(nodes, shards)
    return nodes, shard_sizes


def _propose_moves(
    nodes: DataFrame, edges: DataFrame, hot_keys: HotKeys, round_number: int
) -> DataFrame:
    """Return nodes that would cut `gain` fewer edges in shard `wanted`. A lower degree gives a higher `priority`."""
    neighbours = hot_keys.join(edges, nodes.select("doc_id", "shard"))
    neighbour_counts = neighbours.groupBy(
        *alias_columns(doc_id=col("other"), wanted=col("shard"))
    ).count()
    same_shard_count = F.sum(
        when(col("wanted") == col("shard"), col("count")).otherwise(0)
    )
    aggregations = alias_columns(
        wanted=max_by(
            "wanted", struct("count", _seeded_hash(lit(round_number), "wanted"))
        ),
        gain=F.max("count") - same_shard_count,
        priority=struct(
            *alias_columns(
                links=-F.sum("count"), ticket=_seeded_hash(lit(round_number), "doc_id")
            )
        ),
    )
    return (
        neighbour_counts.join(nodes, "doc_id")
        .groupBy(*nodes.columns)
        .agg(*aggregations)
        .filter(col("gain") > 0)
    )


def _resolve_move_conflicts(
    proposals: DataFrame, edges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Keep moves whose gain stays positive after higher-priority neighbours move, so pairs don't swap forever."""
    moves = proposals.select(
        "doc_id", struct("shard", "wanted", "priority").alias("own")
    )
    neighbour_moves = hot_keys.join(edges, moves).select(
        *alias_columns(doc_id=col("other"), rival=col("own"))
    )
    move_pairs = hot_keys.join(neighbour_moves, moves).filter(
        col("rival.priority") > col("own.priority")
    )
    leaving_target = count_if(col("rival.shard") == col("own.wanted"))
    entering_source = count_if(col("rival.wanted") == col("own.shard"))
    losses = move_pairs.groupBy("doc_id").agg(
        (leaving_target + entering_source).alias("loss")
    )
    improving_moves = proposals.join(losses, "doc_id", "left").filter(
        col("gain") > coalesce("loss", lit(0))
    )
    return improving_moves.drop("loss", "priority")


def _apply_move_quotas(proposals: DataFrame, free_capacity: list[float]) -> DataFrame:
    """Limit moves per shard pair to an equal exchange of bytes plus a pro rata share of the target's free capacity."""
    flows = proposals.groupBy("shard", "wanted").agg(F.sum("size").alias("asked"))
    pair_window = Window.partitionBy(
        least("shard", "wanted"), greatest("shard", "wanted")
    )
    flows = flows.withColumn(
        "exchanged", F.sum("asked").over(pair_window) - F.max("asked").over(pair_window)
    )
    share = col("asked") / F.sum("asked").over(Window.partitionBy("wanted"))
    quota = col("exchanged") + lit(free_capacity)[col("wanted")] * share
    quotas, metrics = materialize_with_metrics(
        flows.withColumn("quota", quota), binding=count_if(col("quota") < col("asked"))
    )
    if not metrics["binding"]:
        return proposals
    ranked = proposals.withColumn("rank", -col("gain") / col("size"))
    with_offsets = sum_before(
        ranked, ["shard", "wanted"], ["rank", "doc_id"], earlier=col("size")
    )
    with_offsets = attach(with_offsets, quotas, ["shard", "wanted"])
    return materialize(
        with_offsets.filter(col("earlier") + col("size") / 2 <= col("quota"))
    )


def _balance_shards(df: DataFrame, shard_sizes: list[int]) -> DataFrame:
    """Assign `shard` by water-filling: the rows bring the smallest shards up to a common target size."""
    new_bytes = df.agg(F.sum("size")).first()[0] or 0
    target_size = min(
        (prefix_sum + new_bytes) / count
        for count, prefix_sum in enumerate(accumulate(sorted(shard_sizes)), start=1)
    )
    end_offsets = list(accumulate(max(target_size - size, 0.0) for size in shard_sizes))
    with_sort_key = df.withColumn("ticket", _seeded_hash("doc_id", "text_crc32"))
    midpoint = col("earlier") + col("size") / 2
    shard = F.size(F.filter(lit(end_offsets), lambda end: end <= midpoint))
    return (
        sum_before(with_sort_key, [], ["ticket"], earlier=col("size"))
        .withColumn("shard", shard)
        .select(df.columns)
    )
