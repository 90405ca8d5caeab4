"""A Parquet table range-partitioned by an integer key, so a merge reads and rewrites only the affected partitions.

Rewritten partitions go to a new directory. A single-row versioned table then maps each partition to its directory,
which makes the commit atomic. The range width is set when the table is first written or replaced.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotline import settings, storage
from lotline.sinks.versioned import Batch, VersionedTable
from lotline.tables import literal_table

# Range numbers wrap around at this limit, so sparse ids cannot create an unbounded number of partitions.
_MAX_RANGES = 65_536
_RANGE_COLUMN = "id_range"


@dataclass(frozen=True)
class _Layout:
    width: int
    schema: str
    # Maps each partition name (e.g. ``id_range=7``) to its folder under the table's data directory.
    folders: dict[str, str]


@dataclass(frozen=True)
class RangeTable:
    """A table range-partitioned by the ``key`` column. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    key: str

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self._layouts.exists()

    def has(self, batch: Batch | None) -> bool:
        """Return whether this micro-batch has already been merged."""
        return self._layouts.has(batch)

    def read(
        self, around: DataFrame | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally pruned to the partitions covering the keys in ``around``.

        If ``before`` is given, read the table as it was before that version.
        """
        layout = self._layout(before)
        return self._read(
            layout,
            set(layout.folders) if around is None else self._touched(layout, around),
        )

    def replace(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Overwrite the table with ``df``, using roughly one range per shuffle partition."""
        low, high = df.agg(F.percentile_approx(self.key, [0.05, 0.95], 100)).first()[
            0
        ] or (0, 0)
        width = max(
            settings.task_rows(self.spark),
            (high - low) // max(2, settings.shuffle_partitions(self.spark)),
        )
        self._commit(df, _Layout(width, "", {}), batch)

    def rewrite(
        self,
        around: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Rewrite the partitions covering the keys in ``around`` by applying ``transform`` to their rows."""
        if self.has(batch):
            return
        layout = self._layout()
        affected_partitions = self._touched(layout, around)
        unchanged_folders = {
            name: folder
            for name, folder in layout.folders.items()
            if name not in affected_partitions
        }
        self._commit(
            transform(self._read(layout, affected_partitions)),
            replace(layout, folders=unchanged_folders),
            batch,
        )

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Upsert ``df``, combining new and existing rows per key with ``merge_fn``. Creates the table if needed."""
        if self.exists():
            self.rewrite(
                df, lambda existing_df: merge_fn(existing_df.unionByName(df)), batch
            )
        else:
            self.replace(merge_fn(df), batch)

    def superseded_folders(self) -> list[str]:
        """Return superseded directories, which the table's owner may delete once no reader or writer needs them."""
        current_folders = self._layout().folders
        superseded_paths = [
            f"{self._data}/{folder}/{name}"
            for folder in storage.list_names(self.spark, self._data)
            for name in self._partitions(folder)
            if current_folders.get(name) != folder
        ]
        return superseded_paths + self._layouts.superseded_folders()

    @property
    def _data(self) -> str:
        return f"{self.path}/data"

    @property
    def _layouts(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/layout", "layout string")

    def _layout(self, before: int | None = None) -> _Layout:
        return _Layout(**json.loads(self._layouts.read(before).first().layout))

    def _range(self, layout: _Layout) -> Column:
        return F.pmod(
            F.call_function("div", F.zeroifnull(self.key), F.lit(layout.width)),
            F.lit(_MAX_RANGES),
        )

    def _touched(self, layout: _Layout, around: DataFrame) -> set[str]:
        return {
            f"{_RANGE_COLUMN}={range_id}"
            for (range_id,) in around.select(self._range(layout)).distinct().collect()
        }

    def _partitions(self, folder: str) -> list[str]:
        return [
            name
            for name in storage.list_names(self.spark, f"{self._data}/{folder}")
            if name.startswith(_RANGE_COLUMN)
        ]

    def _read(self, layout: _Layout, partitions: set[str]) -> DataFrame:
        paths = [
            f"{self._data}/{folder}/{name}"
            for name, folder in layout.folders.items()
            if name in partitions
        ]
        if not paths:
            return literal_table(self.spark, [], layout.schema)
        return self.spark.read.schema(layout.schema).parquet(*paths)

    def _commit(self, df: DataFrame, base_layout: _Layout, batch: Batch | None) -> None:
        folder = uuid.uuid4().hex
        partitioned_df = df.withColumn(_RANGE_COLUMN, self._range(base_layout)).hint(
            "rebalance", _RANGE_COLUMN
        )
        partitioned_df.write.partitionBy(_RANGE_COLUMN).parquet(
            f"{self._data}/{folder}"
        )
        new_folders = dict.fromkeys(self._partitions(folder), folder)
        if new_folders.keys() & base_layout.folders.keys():
            raise ValueError(
                f"The change has rows for ranges of {self.path} that it was not given"
            )
        layout = json.dumps(
            asdict(
                _Layout(
                    base_layout.width,
                    df.schema.toNullable().toDDL(),
                    base_layout.folders | new_folders,
                )
            )
        )
        self._layouts.replace(
            literal_table(self.spark, [{"layout": layout}], self._layouts.schema), batch
        )
