"""Joins for skewed data, where a few keys account for a large share of the rows.

Adaptive query execution splits a skewed partition only if both sides of the join come straight from a shuffle.
A lookup table that was just aggregated by the join key doesn't, so such joins are salted here instead.
"""

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from reelyard.functions.lists import literal_array
from reelyard.operators.frames import materialize

ROWS_PER_TASK = 250_000
MAX_BROADCAST_BYTES = 32 * 2**20

# Limits the broadcast size. A key outside the top 10,000 has under 0.01% of the rows and is joined unsalted.
MAX_HOT_KEYS = 10_000


class HotKeys:
    """Keys with more rows than one task should process, detected in a single aggregation pass.

    Their rows are salted, and the matching rows on the other side are replicated once per salt.
    The salt is a hash of the row, so partitioning is deterministic across task retries.

    To skip the aggregation for precomputed counts, pass one row per key and name the count column in `counted`.
    """

    def __init__(
        self,
        rows: DataFrame,
        key: Sequence[str],
        rows_per_task: int | None = None,
        counted: str | None = None,
    ):
        self.key = list(key)
        self._types = [rows.schema[name].dataType for name in key]
        key_hash = self._key_hash.alias("_hot")
        row_count = col(counted) if counted else count("*")
        num_salts = ceil(row_count / (rows_per_task or ROWS_PER_TASK)).alias("_salts")
        hot_keys = (
            rows.select(key_hash, num_salts)
            if counted
            else rows.groupBy(key_hash).agg(num_salts)
        ).filter(col("_salts") > 1)
        top_keys = hot_keys.orderBy(desc("_salts"), "_hot").take(MAX_HOT_KEYS)
        self._salts = None
        if top_keys:
            salt_counts = literal_array(
                (row.asDict() for row in top_keys), hot_keys.schema.simpleString()
            )
            self._salts = rows.sparkSession.range(1, numPartitions=1).select(
                inline(salt_counts)
            )

    def on(self, *key: str) -> "HotKeys":
        """Return a copy with different key column names, so that several joins can reuse the detected hot keys."""
        renamed = copy.copy(self)
        renamed.key = list(key)
        return renamed

    @property
    def join_key(self) -> list[str]:
        """The columns on which to join the results of `split` and `copy`."""
        return self.key if self._salts is None else [*self.key, "_salt"]

    def split(self, rows: DataFrame) -> DataFrame:
        """Distribute the rows of each hot key across its salt values."""
        if self._salts is None:
            return rows
        salt = when(col("_salts").isNull(), 0).otherwise(
            pmod(xxhash64(*rows.columns), "_salts")
        )
        return self._with_salt_count(rows).select(*rows.columns, salt.alias("_salt"))

    def copy(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup rows of each hot key once per salt value."""
        if self._salts is None:
            return lookup
        salts = sequence(lit(0), coalesce(col("_salts") - 1, lit(0)))
        return self._with_salt_count(lookup).select(
            *lookup.columns, explode(salts).alias("_salt")
        )

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        how: str = "inner",
        shuffle: bool = False,
    ) -> DataFrame:
        """Perform a salted join. With `shuffle`, neither side is broadcast, regardless of Spark's size estimates."""
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(
                f"A salted {how} join would repeat the lookup's unmatched rows"
            )
        replicas = self.copy(lookup)
        return (
            self.split(rows)
            .join(replicas.hint("merge") if shuffle else replicas, self.join_key, how)
            .drop("_salt")
        )

    @property
    def _key_hash(self) -> Column:
        return xxhash64(
            *(
                col(name).try_cast(data_type)
                for name, data_type in zip(self.key, self._types)
            )
        )

    def _with_salt_count(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("_hot", self._key_hash).join(
            broadcast(self._salts), "_hot", "left"
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Return `rows.join(lookup, key, how)`, salting the hot keys of `rows` to spread them across tasks.

    `rows` is read twice, so materialize it if it is expensive to compute.
    """
    return HotKeys(rows, key).join(rows, lookup, how)


def shuffled_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a `salted_join` without broadcasting either side through the driver.

    Spark bases broadcast decisions on compressed file sizes and assumes that explode adds no rows. Such estimates can
    be a hundred times too low.
    """
    return HotKeys(rows, key).join(rows, lookup, how, shuffle=True)


def row_bytes(*columns: Column | str) -> Column:
    """Conservatively estimate the bytes per row that these columns take in a broadcast."""
    return octet_length(struct(*columns).cast("string")) + 16 * (len(columns) + 2)


def estimate_total_bytes(rows: DataFrame, *columns: str) -> int:
    return rows.select(F.sum(row_bytes(*columns))).first()[0] or 0


def fits_broadcast(size_bytes: int) -> bool:
    return size_bytes <= MAX_BROADCAST_BYTES


def lookup_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], lookup_bytes: int
) -> DataFrame:
    """Left join to `lookup`, broadcasting it if its total `row_bytes` fit and using a salted join otherwise."""
    if fits_broadcast(lookup_bytes):
        return rows.join(broadcast(lookup), list(key), "left")
    return salted_join(materialize(rows), lookup, key, "left")
