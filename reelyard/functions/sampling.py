"""Deterministic holdout splits by key hash. A row's assignment is independent of partitioning and other rows."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, conv, lit, md5, substring

SEED = 17
BUCKETS = 10
HOLDOUT_BUCKET = 9


def hash_bucket(*key_cols: str, seed: int = SEED) -> Column:
    """Assign a bucket from 0 to 9 using the first eight hex digits of the MD5 of 'seed:key', modulo 10."""
    digest = md5(
        concat_ws(
            ":",
            lit(str(seed)),
            *(col(col_name).cast("string") for col_name in key_cols)
        )
    )
    return (conv(substring(digest, 1, 8), 16, 10).cast("bigint") % BUCKETS).cast("int")


def is_held_out(*key_cols: str, seed: int = SEED) -> Column:
    """Return whether the key is in the holdout set, which contains about 10% of keys."""
    return hash_bucket(*key_cols, seed=seed) == HOLDOUT_BUCKET
