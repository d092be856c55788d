"""File-based tables with merge-on-read: the latest snapshot in a versioned folder plus the deltas written since."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from reelyard.operators.frames import literal_table, all_not_null, union_all
from reelyard.operators.keyed import latest_per_key
from reelyard.schemas import struct
from reelyard.sources import csv_files, paths
from reelyard.sources.versions import Version, VersionedFolder

TABLE_METADATA_FILE = "_table.json"
MAX_CHANGES = 32
# Compaction includes an older version only if the later versions total at least this fraction of its size in bytes.
COMPACTION_RATIO = 0.25

_JSON_OPTIONS = {
    "ignoreNullFields": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
_WRITE_OPTIONS = {"parquet": {}, "json": _JSON_OPTIONS, "csv": csv_files.WRITE_OPTIONS}
_READ_OPTIONS = {
    "parquet": {},
    "json": _JSON_OPTIONS,
    "csv": csv_files.READ_BACK_OPTIONS,
}

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table(VersionedFolder):
    """A versioned table with a declared schema and an optional primary `key`.

    Duplicate keys resolve to the row with the highest `order` values, with ties going to the latest write. An
    `additive` table sums them instead. The `bookkeeping` columns are stored with each row but returned only on
    request. A row whose `deleted_without` column is null is a tombstone: if it takes precedence, its key is hidden
    from reads. Tombstones stay in storage so that they continue to supersede older rows.
    """

    schema: StructType
    key: Sequence[str] = ()
    order: Sequence[str] = ()
    bookkeeping: StructType = field(default_factory=StructType)
    additive: bool = False
    deleted_without: str | None = None
    file_format: str = "parquet"

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def stored_schema(self) -> StructType:
        return struct(self.schema, self.bookkeeping)

    def create(self) -> None:
        """Create the table folder and a metadata file for other readers. The table is empty until the first write."""
        if not paths.exists(self.spark, f"{self.path}/{TABLE_METADATA_FILE}"):
            properties = {
                name: getattr(self, name)
                for name in ("key", "order", "additive", "file_format")
            }
            metadata_json = json.dumps(
                {**properties, "schema": self.stored_schema.jsonValue()}
            )
            paths.write_text_file(
                self.spark, f"{self.path}/{TABLE_METADATA_FILE}", metadata_json
            )

    def read(
        self, bookkeeping: bool = False, before: Version | None = None
    ) -> DataFrame:
        """Read the current table state, or the state just before the given version."""
        df = self._combined(self.current(before))
        if self.deleted_without:
            df = df.filter(all_not_null(self.deleted_without))
        return df.select(*(self.stored_schema if bookkeeping else self.schema).names)

    def read_version(self, version: Version) -> DataFrame:
        """Read only the rows written in the given version."""
        reader = self.spark.read.format(self.file_format).options(
            **_READ_OPTIONS[self.file_format]
        )
        return reader.schema(self.stored_schema).load(version.path)

    def overwrite(
        self, rows: DataFrame, tag: str | None = None, unique: bool = False
    ) -> Version:
        """Atomically replace the table contents. Readers see the old rows until the write commits.

        The write is skipped if its `tag` is already committed, which makes retries idempotent. Set `unique` only
        if the keys are guaranteed to be unique; it skips deduplication, saving a sort and a shuffle.
        """
        return self.tagged(tag) or self._write(rows, self.next_version(tag=tag), unique)

    def merge(
        self, rows: DataFrame, tag: str | None = None, unique: bool = False
    ) -> Version:
        """Upsert the rows, or append them if the table has no key, by writing a delta instead of a full snapshot."""
        if committed_version := self.tagged(tag):
            return committed_version
        if len(versions := self.current()) > MAX_CHANGES:
            self._fold(versions)
        return self._write(rows, self.next_version("changes", tag), unique)

    def compact(self) -> None:
        """Compact the current versions into a new snapshot that readers can scan without a shuffle."""
        self.overwrite(self._combined(self.current()), unique=True)

    def _fold(self, versions: list[Version]) -> None:
        """Compact the latest versions into one, merging small deltas without rewriting a large snapshot."""
        sizes = [paths.get_size_bytes(self.spark, version.path) for version in versions]
        start = len(versions) - 2
        while start and COMPACTION_RATIO * sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        compacted_version = (
            self.next_version("changes", after=versions[start - 1])
            if start
            else self.next_version()
        )
        self._write(
            self._combined(versions[start:]).hint("rebalance"),
            compacted_version,
            unique=True,
        )

    def _combined(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return literal_table(self.spark, [], self.stored_schema)
        if len(versions) == 1:
            return self.read_version(versions[0])
        base_df, *delta_dfs = (
            self.read_version(v).withColumn("_version", lit(v.number)) for v in versions
        )
        changes_df = union_all(*delta_dfs)
        if not self.key:
            return base_df.union(changes_df)
        # Unmatched base rows avoid a shuffle as long as the changes are small enough to broadcast.
        unmatched_df, matched_df = (
            base_df.join(changes_df, list(self.key), how)
            for how in ("left_anti", "left_semi")
        )
        candidates_df = (
            union_all(matched_df, changes_df)
            if self.order or self.additive
            else changes_df
        )
        return union_all(unmatched_df, self._one_per_key(candidates_df, "_version"))

    def _write(self, rows: DataFrame, version: Version, unique: bool) -> Version:
        typed_df = rows.select(*self.stored_schema.names).to(self.stored_schema)
        output_df = typed_df if unique else self._one_per_key(typed_df)
        writer = output_df.write.format(self.file_format).options(
            **_WRITE_OPTIONS[self.file_format]
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).save(
            version.path
        )
        log.info("Wrote %s", version.path)
        return version

    def _one_per_key(self, rows: DataFrame, *tiebreakers: str) -> DataFrame:
        if not self.key:
            return rows
        valid_df = rows.filter(all_not_null(*self.key))
        if self.additive:
            value_columns = [
                name for name in self.stored_schema.names if name not in self.key
            ]
            return valid_df.groupBy(*self.key).agg(
                *(F.sum(name).alias(name) for name in value_columns)
            )
        return latest_per_key(valid_df, self.key, [*self.order, *tiebreakers])
