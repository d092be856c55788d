"""Version management for a dataset stored as numbered folders.

Each write goes to a new folder and is committed only once Spark adds its _SUCCESS marker. An interrupted job
therefore leaves earlier data readable, and nothing is modified in place or deleted. Each write first creates a
numbered log entry, so the latest versions can be found without listing the full history. Assumes a single writer.
"""

import json
import re
from bisect import bisect_left
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from reelyard.sources import paths

SUCCESS_MARKER = "_SUCCESS"


class Version(NamedTuple):
    """A full 'snapshot', or a 'changes' delta applied on top of the state at version number `after`."""

    number: int
    kind: str
    after: int
    path: str


@dataclass(frozen=True)
class VersionedFolder:
    spark: SparkSession
    path: str

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.current())

    def current(self, before: Version | None = None) -> list[Version]:
        """Return the committed versions that make up the dataset, oldest first."""
        versions = []
        number = before.number - 1 if before else self._last_number()
        while number:
            version = self._finished(number)
            versions, number = (
                ([version, *versions], version.after)
                if version
                else (versions, number - 1)
            )
        return versions

    def tagged(self, tag: str | None) -> Version | None:
        attempts = (
            [] if tag is None else paths.list_names(self.spark, self._tag_folder(tag))
        )
        return next(
            filter(None, (self._finished(int(number)) for number in attempts)), None
        )

    def superseded(self) -> list[Version]:
        """Return the versions that new readers no longer need. Deleting a tagged one lets its load be applied again."""
        active = {version.number for version in self.current()}
        obsolete = (
            self._announced(number)
            for number in range(1, max(active, default=0))
            if number not in active
        )
        return list(filter(None, obsolete))

    def next_version(
        self,
        kind: str = "snapshot",
        tag: str | None = None,
        after: Version | None = None,
    ) -> Version:
        """Log a new version, by default following all earlier ones. Partially written folders are never reused."""
        tag_folder = tag and self._tag_folder(tag)
        number = self._last_number() + 1
        parent_number = (
            0 if kind == "snapshot" else after.number if after else number - 1
        )
        if paths.exists(self.spark, f"{self.path}/{number:08d}-{kind}"):
            paths.write_text_file(self.spark, self._note(number))
            return self.next_version(kind, tag, after)
        paths.write_text_file(
            self.spark, self._note(number), json.dumps([kind, parent_number])
        )
        if tag_folder:
            paths.write_text_file(self.spark, f"{tag_folder}/{number}")
        return self._announced(number)

    def _last_number(self) -> int:
        """Find the latest version number by exponential search, which relies on the log having no gaps."""

        def is_unused(number: int) -> bool:
            return not paths.exists(self.spark, self._note(number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_unused
            )
            - 1
        )

    def _announced(self, number: int) -> Version | None:
        """Read a version from its log entry. Return None if the entry is empty, e.g. after an interrupted write."""
        if not (log_entry := paths.read_text_file(self.spark, self._note(number))):
            return None
        kind, after = json.loads(log_entry)
        return Version(number, kind, after, f"{self.path}/{number:08d}-{kind}")

    def _finished(self, number: int) -> Version | None:
        version = self._announced(number)
        return (
            version
            if version and paths.exists(self.spark, f"{version.path}/{SUCCESS_MARKER}")
            else None
        )

    def _note(self, number: int) -> str:
        return f"{self.path}/_versions/{number}"

    def _tag_folder(self, tag: str) -> str:
        if not re.fullmatch(r"\w[\w.-]*", tag):
            raise ValueError(
                f"A tag may hold only letters, digits, '_', '.' and '-', not {tag!r}"
            )
        return f"{self.path}/_tags/{tag}"
