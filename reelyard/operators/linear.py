"""Distributed solver for large sparse linear systems whose unknowns are coupled through groups.

Movies are coupled through the users who rated them, and people through the films they share. An explicit pairwise
matrix grows quadratically with group size, so the solver is matrix-free: a matrix-vector product is a sum per
group followed by a sum per node, which makes each iteration linear in the number of memberships.

As in Spark's ALS, nodes and groups are hashed into bounded-size blocks with fixed partitioning. Routing tables,
built once, define which values the blocks exchange and in which order. Iterations then shuffle arrays without ids.

Each partition holds one node block and several group blocks, which are processed sequentially and share messages:
one value in each direction per (node, partition) pair. More blocks per partition therefore add no node traffic.

Messages are losslessly compressed, so values with few significant bits take few bytes to shuffle.
"""

import math
import pickle
import sys
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial
from types import SimpleNamespace
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reelyard.operators.frames import (
    materialize,
    alias_columns,
    all_not_null,
    union_all,
)
from reelyard.operators.skew import HotKeys, shuffled_join
from reelyard.sources.paths import ensure_checkpoint_dir

# Small systems are spread over more cores only while each block still gets the minimum number of rows.
MIN_ROWS_PER_BLOCK = 50_000
MAX_ROWS_PER_BLOCK = 500_000
# These limits bound a task's message memory. Systems that exceed them per core get more partitions.
MAX_BLOCKS_PER_PARTITION = 64
MAX_NODES_PER_PARTITION = 2_000_000
STEPS_PER_CHECKPOINT = 12
# A quantized search direction keeps the significant bits in the upper half of a double. Far fewer would slow convergence.
DIRECTION_BITS = 21

# Blocks and partitions send (receiver, (sender, payload)) messages. An inbox maps each sender to its payload.
Messages = Iterator[tuple[int, tuple[int, Any]]]
Inbox = dict[int, Any]
# The shape and compressed bytes of a float64 array.
_Compressed = tuple[tuple[int, ...], bytes]

# Blocks use built-in types so that workers can serialize them without importing this module.
# A node block holds the arrays diagonal, residual, x, direction and product. `routes` maps each partition to the
# positions of the nodes that its groups reference.
_Nodes = SimpleNamespace
# A group block holds each group's strength and each link's node, group and weight. Per node block, `routes` gives the
# members' local positions, `places` their positions in the partition's message, and `lengths` the length of that
# message. `bridges` maps each block that needs group sums to (sources, targets, factors).
_Groups = SimpleNamespace
# A group block (`groups`) with the `node_ids` and `group_ids` that map its positions back to ids.
_NamedGroups = SimpleNamespace
# A group block, its member values, and the weighted sum of those values per group.
_Sums = tuple[_Groups, np.ndarray, np.ndarray]


def solve(
    nodes: DataFrame,
    links: DataFrame,
    tolerance: float = 1e-8,
    max_steps: int = 1_000,
    bridges: DataFrame | None = None,
    scale: float = 1.0,
) -> DataFrame:
    """Return (node, x) rows such that, for every node i,

        diagonal[i] * x[i] - scale * sum of strength[g] * weight[i, g] * weight[j, g] * x[j] = target[i]

    holds within `tolerance`, where the sum runs over the groups g of i and their other members j.

    `nodes` holds (node, diagonal, target) and `links` holds (node, group, weight, strength); both should be
    materialized. The system must be positive definite. The solver uses conjugate gradients with a Jacobi (diagonal)
    preconditioner. Search directions are quantized, which suits systems that are well conditioned after preconditioning.

    Integer weights and strengths keep the sums of quantized values to few significant bits, so messages compress
    well. Pass any fractional factor common to all strengths as `scale`.

    A (group, other, factor) row in `bridges` adds the members of `other`, weighted by `factor`, to the sums for
    the members of `group`. This couples two groups without duplicating their links.
    """
    num_couplings = links.count() + (0 if bridges is None else bridges.count())
    with closing(_Blocks(nodes.sparkSession, nodes.count(), num_couplings)) as blocks:
        matrix = _Matrix(
            blocks,
            nodes,
            links,
            HotKeys(links, ["group"]),
            bridges=bridges,
            scale=scale,
        )
        return matrix.solution(
            _iterate(blocks, matrix, matrix.start(), tolerance, max_steps, rounded=True)
        )


def solve_two_sided(
    nodes: DataFrame,
    groups: DataFrame,
    links: DataFrame,
    tolerance: float = 1e-8,
    max_steps: int = 1_000,
) -> tuple[DataFrame, DataFrame]:
    """Return (node, x) and (group, total) rows for a system in which each group g also has an unknown:

        diagonal[i] * x[i] + sum of weight[i, g] * y[g] = target[i]
        diagonal[g] * y[g] + total[g] = target[g], where total[g] is the sum of weight[i, g] * x[i]

    Eliminating the group unknowns gives a system as in `solve`. `groups` holds (group, diagonal, target, size), where
    size is the group's row count in `links`, which holds (node, group, weight). All inputs should be materialized.
    """
    hot_keys = HotKeys(groups, ["group"], counted="size")
    groups = groups.selectExpr(
        "group", "1D / diagonal AS strength", "double(target) / diagonal AS leaning"
    )
    with closing(_Blocks(nodes.sparkSession, nodes.count(), links.count())) as blocks:
        matrix = _Matrix(blocks, nodes, links, hot_keys, groups=groups)
        state = _iterate(
            blocks,
            matrix,
            matrix.eliminate_groups(matrix.start()),
            tolerance,
            max_steps,
        )
        return matrix.solution(state), matrix.totals(state)


def _iterate(
    blocks: "_Blocks",
    matrix: "_Matrix",
    state: RDD,
    tolerance: float,
    max_steps: int,
    rounded: bool = False,
) -> RDD:
    """Run conjugate gradients. `rounded` loses no accuracy, as x and the residual use the same quantized direction."""
    cached = blocks.keep(state)
    previous_norm = math.inf
    for iteration in range(1, max_steps + 1):
        residual_norms = state.values().map(_compute_residual_norms).collect()
        if all(error <= tolerance for _, error in residual_norms):
            return state

        norm = math.fsum(block_norm for block_norm, _ in residual_norms)
        updated = state.mapValues(partial(_update_direction, norm / previous_norm))
        previous = cached
        cached = blocks.keep(
            matrix.times(updated.mapValues(_quantize_direction) if rounded else updated)
        )
        if iteration % STEPS_PER_CHECKPOINT == 0:
            cached.checkpoint()
        slope, curvature = map(
            math.fsum, zip(*cached.values().map(_slope_and_curvature).collect())
        )
        previous.unpersist()
        state = cached.mapValues(partial(_update_solution, slope / curvature))
        previous_norm = norm
    raise ArithmeticError(f"No solution within {tolerance} after {max_steps} steps")


class _Blocks:
    """Manages co-partitioned RDDs of (block id, payload), so that only the messages between blocks are shuffled.

    A block's partition is its id modulo `partitions`.
    """

    def __init__(self, spark: SparkSession, num_nodes: int, num_couplings: int):
        num_rows = num_nodes + num_couplings
        self._kept = []
        parallelism = min(
            num_rows // MIN_ROWS_PER_BLOCK, spark.sparkContext.defaultParallelism
        )
        min_blocks = max(num_rows / MAX_ROWS_PER_BLOCK, 1)
        min_partitions = math.ceil(
            max(
                min_blocks / MAX_BLOCKS_PER_PARTITION,
                num_nodes / MAX_NODES_PER_PARTITION,
            )
        )
        self.partitions = max(min_partitions, parallelism, 2)
        self.count = self.partitions * math.ceil(min_blocks / self.partitions)
        ensure_checkpoint_dir(spark)

    def of_node(self) -> Column:
        return pmod(xxhash64("node"), self.partitions).cast("int")

    def of_group(self, *key_cols: str) -> Column:
        return pmod(xxhash64(*key_cols), self.count).cast("int")

    def pack(
        self,
        rows: DataFrame,
        build_block: Callable[[pa.Table], Any],
        **derived_cols: Column,
    ) -> RDD:
        """Apply `build_block` to each block's rows, in `block` order. `derived_cols` are added after the shuffle."""

        def serialize_block(table: pa.Table) -> pa.Table:
            payload = zlib.compress(pickle.dumps(build_block(table)), zlib.Z_BEST_SPEED)
            pa.default_memory_pool().release_unused()
            return pa.table({"block": table["block"][:1], "content": [payload]})

        def deserialize_blocks(
            blocks: Iterator[tuple[int, bytes]],
        ) -> Iterator[tuple[int, Any]]:
            return (
                (block_id, pickle.loads(zlib.decompress(payload)))
                for block_id, payload in sorted(blocks)
            )

        partitioned = rows.repartitionById(self.count, "block").select(
            "*", *alias_columns(**derived_cols)
        )
        serialized = partitioned.groupBy("block").applyInArrow(
            serialize_block, "block int, content binary"
        )
        return (
            serialized.rdd.map(tuple)
            .partitionBy(self.partitions)
            .mapPartitions(deserialize_blocks, preservesPartitioning=True)
        )

    def deliver(
        self,
        blocks: RDD,
        messages: RDD,
        handler: Callable[[Any, Inbox], Any],
        shared: bool = False,
        compressed: bool = False,
    ) -> RDD:
        """Apply `handler` to each block and its inbox, or its partition's inbox if `shared` is set.

        Messages are sorted by sender so that floating-point sums are deterministic.
        """

        def process_partition(
            partition: int, records: Messages
        ) -> Iterator[tuple[int, Any]]:
            inboxes = defaultdict(dict)
            for block_id, (sender, payload) in records:
                if sender is None:
                    yield block_id, handler(
                        payload,
                        dict(
                            sorted(inboxes[partition if shared else block_id].items())
                        ),
                    )
                else:
                    inboxes[block_id][sender] = (
                        _decompress(payload) if compressed else payload
                    )

        # The union of co-partitioned RDDs is partition-aware, so a partition's messages all precede its first block.
        combined = messages.partitionBy(self.partitions).union(
            blocks.mapValues(lambda own: (None, own))
        )
        if combined.getNumPartitions() != self.partitions:
            raise RuntimeError("The blocks are not partitioned like their messages")
        return combined.mapPartitionsWithIndex(
            process_partition, preservesPartitioning=True
        )

    def keep(self, blocks: RDD) -> RDD:
        self._kept.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        return blocks

    def close(self) -> None:
        for rdd in self._kept:
            rdd.unpersist()


class _Matrix:
    """An implicit matrix stored as links in group blocks. Hot groups are sharded, and bridges merge the partial sums."""

    def __init__(
        self,
        blocks: _Blocks,
        nodes: DataFrame,
        links: DataFrame,
        hot_keys: HotKeys,
        bridges: DataFrame | None = None,
        groups: DataFrame | None = None,
        scale: float = 1.0,
    ):
        self._blocks = blocks
        self._links = links
        self._scale = scale
        equations = nodes.filter(all_not_null("node")).selectExpr(
            "node", "double(diagonal)", "double(target)"
        )
        equations = equations.withColumn("block", blocks.of_node())
        self._equations = blocks.keep(
            blocks.pack(equations, lambda table: table.sort_by("node"))
        )

        value_exprs = (
            ["double(weight)", "double(strength)"]
            if groups is None
            else ["double(weight)"]
        )
        sharded_links = hot_keys.split(
            links.filter(all_not_null("node", "group")).selectExpr(
                "node", "group", *value_exprs
            )
        )
        if groups is not None:
            sharded_links = union_all(
                sharded_links, hot_keys.copy(groups.filter(all_not_null("group")))
            )
        sharded_links = sharded_links.withColumn(
            "block", blocks.of_group(*hot_keys.join_key)
        )
        self._named = blocks.keep(
            blocks.pack(sharded_links, _index_links, home=blocks.of_node())
        )
        self._members = blocks.keep(
            self._named.mapPartitionsWithIndex(
                _list_members, preservesPartitioning=True
            )
        )
        routed = blocks.deliver(
            self._named, self._members, _with_member_positions, shared=True
        )

        self._bridged = bridges is not None or hot_keys.join_key != hot_keys.key
        if self._bridged:
            # Pack each block's bridges as a message from that block to itself.
            block_bridges = blocks.pack(
                _build_block_bridges(sharded_links, bridges),
                lambda table: (table["block"][0].as_py(), table),
            )
            requests = blocks.deliver(
                self._named, block_bridges, lambda own, inbox: (own, inbox)
            ).flatMap(_request_sums)
            self._groups = blocks.keep(blocks.deliver(routed, requests, _with_bridges))
        else:
            self._groups = blocks.keep(routed.mapValues(lambda own: own.groups))

    def start(self) -> RDD:
        """Return the initial state at x = 0. Each partition sends its member ids to the node blocks only this once."""
        members = self._members.map(
            lambda message: (message[1][0], (message[0], message[1][1]))
        )
        return self._blocks.deliver(self._equations, members, _init_solver_state)

    def eliminate_groups(self, state: RDD) -> RDD:
        terms = (
            self._groups.values()
            .map(_compute_elimination_terms)
            .mapPartitionsWithIndex(_send_totals)
        )
        return self._blocks.deliver(
            state, terms, _apply_group_elimination, compressed=True
        )

    def times(self, state: RDD) -> RDD:
        """Return the state with `product` set to the matrix multiplied by `direction`."""
        contributions = (
            self._sums(state, "direction")
            .values()
            .map(_compute_member_contributions)
            .mapPartitionsWithIndex(_send_totals)
        )
        return self._blocks.deliver(
            state, contributions, partial(_with_product, self._scale), compressed=True
        )

    def solution(self, state: RDD) -> DataFrame:
        solved = self._equations.join(state, self._blocks.partitions)
        return self._stored(solved.values().flatMap(_extract_solution), "node", "x")

    def totals(self, state: RDD) -> DataFrame:
        group_ids = self._named.mapValues(lambda own: own.group_ids)
        shard_totals = group_ids.join(
            self._sums(state, "x").mapValues(lambda own: own[2]),
            self._blocks.partitions,
        ).values()
        shard_totals = self._stored(
            shard_totals.flatMap(lambda own: zip(own[0].to_pylist(), own[1].tolist())),
            "group",
            "total",
        )
        return shard_totals.groupBy("group").agg(F.max("total").alias("total"))

    def _sums(self, state: RDD, vector_name: str) -> RDD:
        messages = state.flatMap(
            lambda block: _build_messages(
                block[0], block[1].routes, getattr(block[1], vector_name)
            )
        )
        sums = self._blocks.deliver(
            self._groups, messages, _sum_groups, shared=True, compressed=True
        )
        return (
            self._blocks.deliver(sums, sums.flatMap(_send_sums), _add_sums)
            if self._bridged
            else sums
        )

    def _stored(self, rows: RDD, key_col: str, value_col: str) -> DataFrame:
        schema = self._links.select(key_col, lit(0.0).alias(value_col)).schema
        return materialize(
            self._links.sparkSession.createDataFrame(rows, schema, verifySchema=False)
        )


def _build_block_bridges(
    sharded_links: DataFrame, bridges: DataFrame | None
) -> DataFrame:
    """Return (group, block, other, source, factor) rows linking each group shard to the shards that add to its sum."""
    shards = materialize(sharded_links.select("group", "block").distinct())
    split_groups = shards.groupBy("group").count().filter(col("count") > 1)
    group_bridges = split_groups.selectExpr(
        "group", "group AS other", "1D AS factor", "true AS within"
    )
    if bridges is not None:
        group_bridges = union_all(
            group_bridges,
            bridges.selectExpr("group", "other", "double(factor)", "false AS within"),
        )
    targets = materialize(shuffled_join(group_bridges, shards, ["group"]))
    block_bridges = shuffled_join(targets, shards.toDF("other", "source"), ["other"])
    return block_bridges.filter("not within or block != source").drop("within")


def _replace_fields(block: SimpleNamespace, **fields: Any) -> SimpleNamespace:
    return SimpleNamespace(**vars(block) | fields)


def _positions_by_block(blocks: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(blocks, kind="stable").astype(np.int32)
    block_ids, starts = np.unique(blocks[order], return_index=True)
    return dict(zip(block_ids.tolist(), np.split(order, starts[1:])))


def _positions(ids: pa.Array, known_ids: pa.Array) -> np.ndarray:
    return pc.index_in(ids, known_ids).to_numpy()


def _lookup_positions(
    ids: dict[int, pa.Array], known_ids: pa.Array
) -> dict[int, np.ndarray]:
    positions = _positions(pa.chunked_array(ids.values(), known_ids.type), known_ids)
    return dict(
        zip(
            ids, np.split(positions, np.cumsum(list(map(len, ids.values())), dtype=int))
        )
    )


def _compress(values: np.ndarray) -> _Compressed:
    """Byte-shuffle and compress doubles. Grouping bytes by position turns unused mantissa bytes into runs of zeros."""
    return values.shape, pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True
    )


def _decompress(compressed_array: _Compressed) -> np.ndarray:
    shape, payload = compressed_array
    byte_planes = np.frombuffer(
        pa.decompress(payload, 8 * math.prod(shape), "zstd"), np.uint8
    ).reshape(8, -1)
    return byte_planes.T.copy().view(np.float64).reshape(shape)


def _build_messages(
    sender: int, routes: dict[int, np.ndarray], values: np.ndarray
) -> Messages:
    return (
        (receiver, (sender, _compress(values.take(positions))))
        for receiver, positions in routes.items()
    )


def _index_links(rows: pa.Table) -> _NamedGroups:
    """Build a group block, indexing ids in sorted order so that a recomputed block still matches existing routes.

    Rows with a null node carry only group attributes.
    """
    node_ids = rows["node"].unique().drop_null().sort()
    group_ids = rows["group"].unique().sort()
    groups = _Groups()
    group_idx = _positions(rows["group"], group_ids)
    for name in {"strength", "leaning"}.intersection(rows.column_names):
        vars(groups)[name] = values = np.zeros(len(group_ids))
        values[group_idx[rows[name].is_valid().to_numpy()]] = (
            rows[name].drop_null().to_numpy()
        )

    link_idx = np.flatnonzero(rows["node"].is_valid().to_numpy())
    node_idx = _positions(rows["node"].drop_null(), node_ids)
    order = np.argsort(group_idx[link_idx].astype(np.int64) * len(node_ids) + node_idx)
    link_idx, groups.node = link_idx[order], node_idx[order]
    groups.group, groups.weight = (
        group_idx[link_idx],
        rows["weight"].to_numpy()[link_idx],
    )
    node_blocks = np.empty(len(node_ids), np.int32)
    node_blocks[groups.node] = rows["home"].to_numpy()[link_idx]
    groups.routes = _positions_by_block(node_blocks)
    return _NamedGroups(groups=groups, node_ids=node_ids, group_ids=group_ids)


def _list_members(
    partition: int, blocks: Iterator[tuple[int, _NamedGroups]]
) -> Messages:
    """Return a partition's sorted, distinct member ids per node block, as messages addressed to that partition."""
    members = {}
    for _, block in blocks:
        for node_block, positions in block.groups.routes.items():
            ids = block.node_ids.take(positions)
            members[node_block] = (
                pa.chunked_array([members[node_block], ids]).unique()
                if node_block in members
                else ids
            )
    return (
        (partition, (node_block, ids.sort())) for node_block, ids in members.items()
    )


def _with_member_positions(own: _NamedGroups, members: Inbox) -> _NamedGroups:
    positions = {
        node_block: _positions(own.node_ids.take(route), members[node_block])
        for node_block, route in own.groups.routes.items()
    }
    lengths = {node_block: len(ids) for node_block, ids in members.items()}
    return _replace_fields(
        own, groups=_replace_fields(own.groups, places=positions, lengths=lengths)
    )


def _request_sums(block: tuple[int, tuple[_NamedGroups, Inbox]]) -> Messages:
    sender, (group_block, inbox) = block
    for bridges in inbox.values():
        targets = _positions(bridges["group"], group_block.group_ids)
        factors = bridges["factor"].to_numpy()
        for source, rows in _positions_by_block(bridges["source"].to_numpy()).items():
            yield source, (
                sender,
                (
                    bridges["other"].take(rows).combine_chunks(),
                    targets[rows],
                    factors[rows],
                ),
            )


def _with_bridges(own: _NamedGroups, asked: Inbox) -> _Groups:
    sources = _lookup_positions(
        {block: group_ids for block, (group_ids, _, _) in asked.items()}, own.group_ids
    )
    return _replace_fields(
        own.groups,
        bridges={block: (sources[block], *asked[block][1:]) for block in asked},
    )


def _sum_groups(groups: _Groups, inbox: Inbox) -> _Sums:
    values = np.empty(sum(map(len, groups.routes.values())))
    for node_block, positions in groups.routes.items():
        values[positions] = inbox[node_block][groups.places[node_block]]
    sums = np.bincount(
        groups.group, groups.weight * values[groups.node], len(groups.strength)
    )
    return groups, values, sums.astype(float)


def _send_sums(block: tuple[int, _Sums]) -> Messages:
    sender, (groups, _, sums) = block
    for receiver, (sources, targets, factors) in groups.bridges.items():
        yield receiver, (sender, (targets, factors * sums[sources]))


def _add_sums(own: _Sums, inbox: Inbox) -> _Sums:
    groups, values, sums = own
    sums = sums.copy()
    for targets, partial_sums in inbox.values():
        np.add.at(sums, targets, partial_sums)
    return groups, values, sums


def _compute_member_contributions(own: _Sums) -> tuple[_Groups, np.ndarray]:
    """For each member, sum the contributions from the other members of its groups in this block."""
    groups, values, sums = own
    contributions = sums[groups.group] - groups.weight * values[groups.node]
    contributions *= groups.weight * groups.strength[groups.group]
    return groups, np.bincount(groups.node, contributions)


def _send_totals(
    partition: int, blocks: Iterator[tuple[_Groups, np.ndarray]]
) -> Messages:
    """Pre-aggregate contributions across a partition's blocks, so that it sends one total per node."""
    totals = {}
    for groups, contributions in blocks:
        for node_block, positions in groups.routes.items():
            if node_block not in totals:
                totals[node_block] = np.zeros(
                    (groups.lengths[node_block], *contributions.shape[1:])
                )
            totals[node_block][groups.places[node_block]] += contributions[positions]
    return (
        (node_block, (partition, _compress(total)))
        for node_block, total in totals.items()
    )


def _with_product(scale: float, own: _Nodes, inbox: Inbox) -> _Nodes:
    product = own.diagonal * own.direction
    for sender, contributions in inbox.items():
        product[own.routes[sender]] -= scale * contributions
    return _replace_fields(own, product=product)


def _init_solver_state(equations: pa.Table, members: Inbox) -> _Nodes:
    routes = _lookup_positions(members, equations["node"].combine_chunks())
    zeros = np.zeros(len(equations))
    diagonal = equations["diagonal"].to_numpy()
    target = equations["target"].to_numpy()
    return _Nodes(
        routes=routes, diagonal=diagonal, residual=target, x=zeros, direction=zeros
    )


def _compute_elimination_terms(groups: _Groups) -> tuple[_Groups, np.ndarray]:
    """Compute the terms that eliminating the group unknowns subtracts from each member's diagonal and target."""
    diagonal = np.bincount(
        groups.node, groups.weight**2 * groups.strength[groups.group]
    )
    target = np.bincount(groups.node, groups.weight * groups.leaning[groups.group])
    return groups, np.column_stack([diagonal, target])


def _apply_group_elimination(own: _Nodes, inbox: Inbox) -> _Nodes:
    reduced = np.stack([own.diagonal, own.residual])
    for sender, terms in inbox.items():
        reduced[:, own.routes[sender]] -= terms.T
    return _replace_fields(own, diagonal=reduced[0], residual=reduced[1])


def _compute_residual_norms(own: _Nodes) -> tuple[float, float]:
    return (own.residual**2 / own.diagonal).sum(), np.abs(own.residual).max()


def _update_direction(momentum: float, own: _Nodes) -> _Nodes:
    return _replace_fields(
        own, direction=own.residual / own.diagonal + momentum * own.direction
    )


def _quantize_direction(own: _Nodes) -> _Nodes:
    mantissas, exponents = np.frexp(own.direction)
    return _replace_fields(
        own,
        direction=np.ldexp(
            np.rint(mantissas * 2**DIRECTION_BITS), exponents - DIRECTION_BITS
        ),
    )


def _slope_and_curvature(own: _Nodes) -> tuple[float, float]:
    return (own.direction * own.residual).sum(), (own.direction * own.product).sum()


def _update_solution(step: float, own: _Nodes) -> _Nodes:
    return _replace_fields(
        own, x=own.x + step * own.direction, residual=own.residual - step * own.product
    )


def _extract_solution(block: tuple[pa.Table, _Nodes]) -> Iterator[tuple[Any, float]]:
    equations, state = block
    return zip(equations["node"].to_pylist(), state.x.tolist())


# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
