"""Exact top-k inner product search over vector-approximation files (Weber, Schek and Blott, VLDB 1998).

The index is a table of blocks. Each block divides every dimension into equal-frequency slices and stores its vectors
along with their grid cells, at one byte per component.

1. Filter: each query block scans the cells of each index block to get lower and upper bounds on every score, without
   reading exact vectors. A query's pruning threshold (`floor`) is its k-th highest lower bound over the whole index.
2. Refine: a query searches only the blocks with an upper bound at or above its threshold, which are few regardless
   of index size. It scores exact vectors in descending order of upper bound until no other can enter the top k.

Edge cases: rows with a null id, a null vector or a null component are dropped; duplicate ids keep the greatest
vector; shorter vectors are zero-padded; scores that overflow 64 bits saturate; ties go to the smaller id; empty
input on either side gives empty output; extra columns are ignored.
"""

from collections.abc import Iterator
from functools import partial
from io import BytesIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    collect_list,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelyard.llm.tables import attach
from reelyard.operators.frames import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
)
from reelyard.operators.keyed import top_per_key

SLICES = 64
COMPONENTS_PER_BLOCK = 2**18

# Number of bounds a task holds in memory at once, and of exact vectors it reads before the first early-stop check.
_BOUNDS_PER_SCAN = 2**19
_INITIAL_READ_SIZE = 16
_LONG_MAX = 2**63 - 1
_BLOCK_SCHEMA = "block long, ids binary, vectors binary, marks binary, cells binary"


def quantise(vector: Column | str, scale: int = 256) -> Column:
    """Map each component to floor(scale * x), or to null if it is null or not finite."""
    return transform(
        vector, lambda x: when(F.abs(x) < float("inf"), floor(x.cast("double") * scale))
    )


def build_index(vectors: DataFrame) -> DataFrame:
    """Build a VA-file index from (vec_id, integer vector) rows. It can be persisted and reused across searches."""
    return _pack_blocks(_assign_blocks(vectors))


def search(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return the top k (query_id, rank, vec_id, score) for each query (vec_id, vector), excluding its own id.

    One high-norm vector can route every query to its block, so each block's queries are salted into bounded groups.
    """
    candidates = find_candidate_blocks(index, queries, k)
    salt_counts = materialize(
        candidates.groupBy("block").agg(
            ceil(_total_components() / COMPONENTS_PER_BLOCK).alias("parties")
        )
    )
    salted_groups = attach(candidates, salt_counts, ["block"]).groupBy(
        "block", pmod(xxhash64("vec_id"), "parties").alias("party")
    )
    query_batches = salted_groups.agg(
        collect_list(struct("vec_id", "vector", "floor")).alias("visitors")
    )
    replicated_index = attach(index, salt_counts, ["block"]).withColumn(
        "party", explode(sequence(lit(0), col("parties") - 1))
    )

    joined = replicated_index.join(query_batches.hint("merge"), ["block", "party"])
    scores = joined.mapInArrow(
        partial(_score_candidates, k), "query_id long, vec_id long, score long"
    )
    top_k = top_per_key(scores, ["query_id"], [desc("score"), asc("vec_id")], k)
    return top_k.select("query_id", "rank", "vec_id", "score")


def find_candidate_blocks(index: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return (vec_id, vector, floor, block) for each query and each block that its score bounds cannot prune."""
    queries = _assign_blocks(queries)
    query_blocks = (
        _pack_blocks(queries)
        .select("block", "ids", "vectors")
        .toDF("query_block", "query_ids", "queries")
    )
    replicated_cells = index.drop("vectors").withColumn(
        "query_block", explode(_block_numbers(query_blocks, "query_block"))
    )
    replicated_queries = query_blocks.withColumn(
        "block", explode(_block_numbers(index, "block"))
    )
    block_pairs = replicated_cells.join(
        replicated_queries.hint("merge"), ["block", "query_block"]
    )
    schema = "vec_id long, block long, upper double, lowers array<double>"
    bounds = materialize_as_table(
        block_pairs.mapInArrow(partial(_scan_cells, k), schema)
    )

    top_lower_bounds = top_per_key(
        bounds.select("vec_id", explode("lowers").alias("floor")),
        ["vec_id"],
        [desc("floor")],
        k,
    )
    thresholds = top_lower_bounds.filter(col("rank") == k).join(
        queries.drop("block"), "vec_id"
    )
    candidates = bounds.join(thresholds, "vec_id").filter(col("upper") >= col("floor"))
    return materialize_as_table(candidates.select("vec_id", "vector", "floor", "block"))


def approximate_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the slice boundaries (marks), indexed by (mark, dimension), and each vector's cell."""
    marks = np.sort(vectors, axis=0)[
        np.linspace(0, len(vectors) - 1, SLICES + 1).astype(int)
    ]
    return marks, sum(
        (vectors >= mark for mark in marks[1:-1]), np.zeros(vectors.shape, np.uint8)
    )


def score_bounds(
    marks: np.ndarray, cells: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, for each query, the lower and upper score bounds of every cell."""
    low, high = (
        np.take_along_axis(marks.astype(float), cells.astype(int) + offset, axis=0)
        for offset in (0, 1)
    )
    centres = (low + high) / 2
    # Widen the cells by a tolerance well above the floating-point summation error.
    radii = (high - low) / 2 + (np.abs(low) + np.abs(high)) * 1e-10
    batch_size = max(_BOUNDS_PER_SCAN // len(cells), 1)
    for start in range(0, len(queries), batch_size):
        batch = queries[start : start + batch_size].astype(float)
        midpoint, margin = batch @ centres.T, np.abs(batch) @ radii.T
        yield from zip(
            *(
                bound.clip(-_LONG_MAX, _LONG_MAX)
                for bound in (midpoint - margin, midpoint + margin)
            )
        )


def refine_candidates(
    query: np.ndarray, vectors: np.ndarray, upper: np.ndarray, threshold: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and exact scores of the rows evaluated, best first. Rows bounded by -inf are skipped."""
    indices = np.flatnonzero((upper >= threshold) & (upper > -np.inf))
    indices = indices[np.argsort(-upper[indices])]
    scores = np.empty(0, np.int64)
    while len(scores) < len(indices) and (
        len(scores) < k or upper[indices[len(scores)]] >= np.partition(scores, -k)[-k]
    ):
        scores = np.append(
            scores,
            _exact_scores(
                query,
                vectors[indices[len(scores) : 2 * len(scores) + _INITIAL_READ_SIZE]],
            ),
        )
    order = np.lexsort((indices[: len(scores)], -scores))
    return indices[order], scores[order]


def _exact_scores(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    if (
        np.abs(vectors.astype(float)) @ np.abs(query.astype(float))
    ).max() < _LONG_MAX / 2:
        return vectors @ query
    return (
        (vectors.astype(object) @ query.astype(object))
        .clip(-_LONG_MAX, _LONG_MAX)
        .astype(np.int64)
    )


def _assign_blocks(vectors: DataFrame) -> DataFrame:
    """Return (vec_id, vector, block) for valid rows, deduplicated and hashed by id into evenly sized blocks."""
    valid = vectors.filter(isnotnull("vec_id") & forall("vector", isnotnull))
    deduplicated = valid.groupBy(col("vec_id").cast("long")).agg(
        F.max("vector").cast("array<long>").alias("vector")
    )
    materialized, metrics = materialize_with_metrics(
        deduplicated, components=_total_components()
    )
    num_blocks = (metrics["components"] or 0) // COMPONENTS_PER_BLOCK + 1
    return materialized.withColumn("block", pmod(xxhash64("vec_id"), num_blocks))


def _total_components() -> Column:
    return F.sum(size("vector") + 1)


def _pack_blocks(rows: DataFrame) -> DataFrame:
    """Pack each block into a single row, with its vectors sorted by id."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(batches):
            ids, vectors = _unpack_vectors(row["members"])
            arrays = zip(
                ("ids", "vectors", "marks", "cells"),
                (ids, vectors, *approximate_vectors(vectors)),
            )
            yield pa.record_batch(
                {"block": [row["block"].as_py()]}
                | {name: [_serialise_array(array)] for name, array in arrays}
            )

    blocks = rows.groupBy("block").agg(
        sort_array(collect_list(struct("vec_id", "vector"))).alias("members")
    )
    return materialize(blocks.mapInArrow(pack_batches, _BLOCK_SCHEMA))


def _block_numbers(blocks: DataFrame, column: str) -> Column:
    return sequence(lit(0), lit(blocks.agg(F.max(column)).first()[0] or 0).cast("long"))


def _scan_cells(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the maximum upper bound and the top k lower bounds (padded with -inf) for each query and block."""
    padding = np.full(k, -np.inf)
    for row in _iter_rows(batches):
        query_ids, queries = _deserialise_arrays(row, "query_ids", "queries")
        upper_bounds, lower_bounds = [], []
        for _, lower, upper in _bounds_excluding_self(row, query_ids, queries):
            upper_bounds.append(upper.max())
            lower_bounds.append(
                np.partition(np.append(padding, lower), -k)[-k:].tolist()
            )
        block_ids = np.full(len(query_ids), row["block"].as_py())
        yield pa.record_batch(
            {
                "vec_id": query_ids,
                "block": block_ids,
                "upper": upper_bounds,
                "lowers": lower_bounds,
            }
        )


def _score_candidates(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        ids, vectors = _deserialise_arrays(row, "ids", "vectors")
        query_ids, queries = _unpack_vectors(row["visitors"])
        thresholds = row["visitors"].values.field("floor").to_numpy()
        bounds = _bounds_excluding_self(row, query_ids, queries)
        results = []
        for query_id, threshold, (query, _, upper) in zip(
            query_ids, thresholds, bounds
        ):
            indices, scores = refine_candidates(query, vectors, upper, threshold, k)
            results.append(
                np.stack(
                    [np.full(len(indices[:k]), query_id), ids[indices[:k]], scores[:k]]
                )
            )
        yield pa.record_batch(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _bounds_excluding_self(
    block: pa.StructScalar, query_ids: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query, truncated or padded to the block's width, with its score bounds. Self-matches get -inf."""
    ids, marks, cells = _deserialise_arrays(block, "ids", "marks", "cells")
    width = cells.shape[1]
    queries = np.pad(
        queries[:, :width], [(0, 0), (0, max(width - queries.shape[1], 0))]
    )
    for query_id, query, (lower, upper) in zip(
        query_ids, queries, score_bounds(marks, cells, queries)
    ):
        is_self = ids == query_id
        lower[is_self] = upper[is_self] = -np.inf
        yield query, lower, upper


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (row for batch in batches for row in batch.to_struct_array())


def _unpack_vectors(members: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a list of structs into an id array and a zero-padded matrix of vectors."""
    vectors = members.values.field("vector")
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return members.values.field("vec_id").to_numpy(), matrix


def _serialise_array(array: np.ndarray) -> bytes:
    """Serialise an integer array using the narrowest signed dtype that fits its values."""
    dtype = np.min_scalar_type(
        min(int(array.min(initial=0)), -int(array.max(initial=0)) - 1)
    )
    np.save(buffer := BytesIO(), array.astype(dtype))
    return buffer.getvalue()


def _deserialise_arrays(row: pa.StructScalar, *names: str) -> list[np.ndarray]:
    return [np.load(BytesIO(row[name].as_py())).astype(np.int64) for name in names]
