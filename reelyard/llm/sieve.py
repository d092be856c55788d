"""Join wide rows to a table that is too large to broadcast, without shuffling rows that cannot match.

The table's keys are summarised in a split-block Bloom filter (Putze, Sanders and Singler, 2007), which is broadcast.
Each key hashes to one block and sets one bit per word. The filter has no false negatives, so the join is exact.
"""

import math
import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, pmod, xxhash64

from reelyard.operators.frames import union_all

# Gives a false positive rate of about 0.1%.
KEYS_PER_BLOCK = 32
# Above this, the false positive rate reaches a third and the filter is no longer worth its pass over the rows.
MAX_KEYS_PER_BLOCK = 128
# Caps the broadcast size: a block is a row of nine longs, so the filter takes at most 18 MB.
MAX_BLOCKS = 2**18

_WORDS = [f"_word{index}" for index in range(8)]


def bloom_filter_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join `rows` to a materialized `lookup` whose join key has the same type.

    A left join scans `rows` twice.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"A sieved join is inner or left, not {how}")
    num_keys = lookup.count()
    if num_keys > MAX_KEYS_PER_BLOCK * MAX_BLOCKS:
        return rows.join(lookup.hint("merge"), key, how)
    candidates, unmatched = split_by_bloom_filter(
        rows,
        lookup,
        key,
        blocks=min(math.ceil(num_keys / KEYS_PER_BLOCK) or 1, MAX_BLOCKS),
    )
    joined = candidates.join(lookup.hint("merge"), key, how)
    return joined if how == "inner" else union_all(joined, unmatched)


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str, blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key may be in `lookup` and those whose key definitely is not."""
    key_hash = xxhash64(key).alias("_hash")
    masks = {word: _bit_mask(index) for index, word in enumerate(_WORDS)}
    block = pmod(xxhash64("_hash"), blocks).alias("_block")
    bloom_filter = (
        lookup.select(key_hash)
        .groupBy(block)
        .agg(*(bit_or(mask).alias(word) for word, mask in masks.items()))
    )
    probed = (
        rows.select("*", key_hash)
        .select("*", block)
        .join(broadcast(bloom_filter), "_block", "left")
    )
    might_match = reduce(
        operator.and_,
        (col(word).bitwiseAND(mask).eqNullSafe(mask) for word, mask in masks.items()),
    )
    return probed.filter(might_match).select(rows.columns), probed.filter(
        ~might_match
    ).select(rows.columns)


def _bit_mask(word_index: int) -> Column:
    """Return a key's single-bit mask for one word, selected by six bits of its hash."""
    return expr(f"shiftleft(1L, int(shiftright(_hash, {6 * word_index}) & 63))")
