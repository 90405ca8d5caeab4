"""A versioned Parquet table with atomic commits.

Every write goes to a new numbered subdirectory and is committed only once Spark writes its ``_SUCCESS`` marker.
A job can therefore read the table it is about to overwrite, an interrupted job leaves the previous version
readable, and nothing is ever renamed or deleted. Concurrent writers are not supported.
"""

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lotline import storage

_VERSION_FOLDER_PATTERN = re.compile(
    r"(\d+)-(whole|added)-[0-9a-f]+(?:-batch-(\d+)-of-(.+))?"
)


class Batch(NamedTuple):
    """A streaming micro-batch identifier. The stream id comes from the query's checkpoint."""

    stream: str
    number: int


class _Version(NamedTuple):
    number: int
    whole: bool
    folder: str
    batch: Batch | None


@dataclass(frozen=True)
class VersionedTable:
    """A table made up of the latest full snapshot plus any subsequent appends.

    ``merge`` turns appends into upserts. It must reduce rows to one per key and be idempotent. It is applied on
    every read (merge-on-read), so the cost of a write depends only on its own rows. After
    ``fold_after`` appends, the table is compacted into a new snapshot. This suits small tables; for large ones,
    use :class:`lotline.sinks.ranges.RangeTable`.
    """

    spark: SparkSession
    path: str
    schema: str | None = None
    merge: Callable[[DataFrame], DataFrame] | None = None
    fold_after: int = 16

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return any(self._newest_first())

    def has(self, batch: Batch | None) -> bool:
        """Return whether this micro-batch has already been committed, regardless of other writes before or since.

        A table accepts batches from only one checkpoint, since a new checkpoint would replay the same input.
        """
        last_batch = batch and next(
            (version.batch for version in self._newest_first() if version.batch), None
        )
        if last_batch and last_batch.stream != batch.stream:
            raise ValueError(
                f"{self.path} is fed from another checkpoint; resume that one, or seed a new table"
            )
        return bool(last_batch) and batch.number <= last_batch.number

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table, or its state prior to version ``before``. Later writes do not affect the result."""
        folders = [version.folder for version in self._current(before)]
        if not folders:
            raise FileNotFoundError(f"No complete version of {self.path}")
        df = (
            self.spark.read.schema(self.schema) if self.schema else self.spark.read
        ).parquet(*folders)
        return self.merge(df) if self.merge and len(folders) > 1 else df

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df``, unless ``batch`` has already been committed."""
        self._write(df, "whole", batch)

    def append(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append ``df``, unless ``batch`` has already been committed."""
        if self.merge and len(list(self._current())) > self.fold_after:
            self._write(self.read().unionByName(df), "whole", batch)
        else:
            self._write(df, "added", batch)

    def superseded_folders(self) -> list[str]:
        """Return superseded version directories, which the table's owner may delete once no reader needs them."""
        versions = list(self._newest_first())
        retained_versions = {
            *self._current(),
            next((version for version in versions if version.batch), None),
        }
        return [
            version.folder for version in versions if version not in retained_versions
        ]

    def _write(self, df: DataFrame, version_type: str, batch: Batch | None) -> None:
        if self.has(batch):
            return
        next_version = next((version.number + 1 for version in self._newest_first()), 0)
        batch_suffix = f"-batch-{batch.number}-of-{batch.stream}" if batch else ""
        writer = (self.merge(df) if self.merge else df).write
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(
            f"{self.path}/{next_version:010d}-{version_type}-{uuid.uuid4().hex[:8]}{batch_suffix}"
        )

    def _newest_first(self) -> Iterator[_Version]:
        """Yield committed versions, newest first, checking their ``_SUCCESS`` markers lazily."""
        for name in reversed(storage.list_names(self.spark, self.path)):
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            folder = f"{self.path}/{name}"
            if match and storage.exists(self.spark, f"{folder}/_SUCCESS"):
                yield _Version(
                    int(match[1]),
                    match[2] == "whole",
                    folder,
                    match[3] and Batch(match[4], int(match[3])),
                )

    def _current(self, before: int | None = None) -> Iterator[_Version]:
        for version in self._newest_first():
            if before is None or version.number < before:
                yield version
                if version.whole:
                    return
