"""Versioned Parquet tables with atomic appends and upserts.

Spark's overwrite deletes before it renames, and its append commits file by file. Here each write goes to a
new directory and becomes visible only once a small manifest lists it, so a failed writer leaves the
previous version intact and readers of earlier versions are unaffected.

A table instance reads the snapshot it was opened at, plus its own writes. Concurrency control is optimistic:
if another writer has committed since, the next write fails and leaves the table unchanged.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, trunc
from pyspark.sql.types import DateType, StructType

from gridtide.columns import quote_column_names
from gridtide.functions.clock import utc_date
from gridtide.sources.files import read_parquet
from gridtide.sources.filesystem import (
    delete_dir,
    list_names,
    publish_text,
    read_text,
    total_bytes,
)

GRAINS = ("day", "week", "month")
MAX_LAYERS = 8
_PARTITION = "stored_span"


@dataclass(frozen=True)
class Manifest:
    """Metadata for one table version, including its data directories and last committed micro-batch ID."""

    grain: str | None = None
    version: int = 0
    folders: list[str] = field(default_factory=list)
    schema: dict | None = None
    batch_id: int = -1
    notes: dict = field(default_factory=dict)

    def layers(self) -> dict[str, list[str]]:
        """Map each partition's start date to its layers (data directories), oldest first."""
        layers_by_partition = defaultdict(list)
        for folder in self.folders:
            layers_by_partition[folder.partition("=")[2]].append(folder)
        return layers_by_partition


class StoredTable:
    """A table that supports appends and full overwrites. Writes with a streaming `batch_id` are idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        versions = [
            int(name[1:-5])
            for name in list_names(spark, f"{path}/_manifests")
            if name.endswith(".json")
        ]
        self.manifest = self._manifest_of(max(versions)) if versions else Manifest()
        self._own_folders: set[str] = set()

    def exists(self) -> bool:
        return self.manifest.version > 0

    def includes(self, batch_id: int | None) -> bool:
        """Check whether a micro-batch is already committed. A stream only ever retries its last batch."""
        if batch_id is not None and batch_id < self.manifest.batch_id:
            raise ValueError(
                f"{self.path} is past batch {batch_id}; was the stream's checkpoint lost or replaced?"
            )
        return batch_id == self.manifest.batch_id

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes don't affect the result."""
        if self.manifest.grain and len(self.manifest.layers()) < len(
            self.manifest.folders
        ):
            raise ValueError(
                f"{self.path} has upserts to resolve; open it as a MergedTable, or compact it first"
            )
        return self._read(self.manifest.folders)

    @property
    def n_appends(self) -> int:
        return len(self.manifest.folders)

    def read_appends(self, after: int) -> DataFrame:
        """Read the rows appended since `n_appends` was equal to `after`."""
        return self._read(self.manifest.folders[after:])

    def with_rows(self, df: DataFrame) -> DataFrame:
        """Union `df` with the matching columns of the table, if it exists."""
        return (
            df.unionByName(self.read().select(*quote_column_names(df.columns)))
            if self.exists()
            else df
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        self._commit(df, self.manifest.folders, batch_id)

    def replace(
        self, df: DataFrame, batch_id: int | None = None, notes: dict | None = None
    ) -> None:
        """Overwrite the table with `df`. `notes` holds small metadata values saved in the same commit."""
        self._commit(df, [], batch_id, notes=notes or {})

    def superseded_folders(self) -> list[str]:
        """List the directories left by overwrites and aborted writes, for a retention policy to delete."""
        next_version = _version_name(self.manifest.version + 1)
        version_dirs = [
            name
            for name in list_names(self.spark, self.path)
            if name.startswith("v") and name < next_version
        ]
        data_dirs = {
            folder
            for name in version_dirs
            for folder in self._span_folders(name) or [name]
        }
        return [
            f"{self.path}/{folder}"
            for folder in sorted(data_dirs.difference(self.manifest.folders))
        ]

    def clear_superseded(self) -> None:
        """Delete superseded directories written by this instance. Only safe when older versions have no readers."""
        for folder in self._own_folders.difference(self.manifest.folders):
            delete_dir(self.spark, f"{self.path}/{folder}")
        self._own_folders.intersection_update(self.manifest.folders)

    def _span_folders(self, folder: str) -> list[str]:
        names = list_names(self.spark, f"{self.path}/{folder}")
        return [
            f"{folder}/{name}" for name in names if name.startswith(f"{_PARTITION}=")
        ]

    def _read(self, folders: list[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        schema = StructType.fromJson(self.manifest.schema)
        if not folders:
            return self.spark.range(0).select(
                *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
            )
        return read_parquet(
            self.spark, *(f"{self.path}/{name}" for name in folders), schema=schema
        )

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        df.write.parquet(f"{self.path}/{folder}")
        return [folder]

    def _commit(
        self, df: DataFrame, kept: list[str], batch_id: int | None, **manifest_updates
    ) -> None:
        if self.includes(batch_id):
            return
        version = self.manifest.version + 1
        new_folders = self._write(df, f"{_version_name(version)}-{uuid.uuid4().hex}")
        manifest = replace(
            self.manifest,
            version=version,
            folders=kept + new_folders,
            schema=df.schema.jsonValue(),
            batch_id=self.manifest.batch_id if batch_id is None else batch_id,
            **manifest_updates,
        )
        publish_text(
            self.spark, self._manifest_path(version), json.dumps(asdict(manifest))
        )
        self.manifest = manifest
        self._own_folders.update(new_folders)

    def _manifest_path(self, version: int) -> str:
        return f"{self.path}/_manifests/{_version_name(version)}.json"

    def _manifest_of(self, version: int) -> Manifest:
        return Manifest(
            **json.loads(read_text(self.spark, self._manifest_path(version)))
        )


class MergedTable(StoredTable):
    """A merge-on-read table whose upsert cost is proportional to the size of the incoming data.

    `resolve` deduplicates or merges rows, and must give the same result whether applied at once or incrementally.
    An upsert applies it to the incoming rows and adds a layer to each affected `time_column` partition; readers
    merge the partitions that have multiple layers. A partition (span) is a UTC day, week or month, fixed by
    `grain` at table creation. Choose a grain that keeps the partitions still receiving updates cheap to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        resolve: Callable[[DataFrame], DataFrame],
        time_column: str = "start_time",
        grain: str = "month",
    ):
        if grain not in GRAINS:
            raise ValueError(
                f"The grain must be one of {', '.join(GRAINS)}, not {grain!r}"
            )
        super().__init__(spark, path)
        self.manifest = replace(self.manifest, grain=self.manifest.grain or grain)
        self.resolve = resolve
        self.time_column = time_column

    def read(
        self, spans: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the current or an earlier version, optionally pruned to the partitions in `spans`."""
        layers_by_partition = (
            self.manifest if version is None else self._manifest_of(version)
        ).layers()
        partitions = [
            layers
            for partition, layers in layers_by_partition.items()
            if spans is None or partition in spans
        ]
        compacted_df = self._read(
            [layers[0] for layers in partitions if len(layers) == 1]
        )
        unmerged_folders = [
            folder for layers in partitions if len(layers) > 1 for folder in layers
        ]
        return (
            compacted_df.unionByName(self._resolved(unmerged_folders))
            if unmerged_folders
            else compacted_df
        )

    def count_stored(self, spans: Collection[str]) -> int:
        """Count the given partitions' rows before merging, as a cheap upper bound on what `read` returns."""
        layers_by_partition = self.manifest.layers()
        return self._read(
            [folder for partition in spans for folder in layers_by_partition[partition]]
        ).count()

    def spans_changed(self, since: int) -> set[str]:
        """Return the partitions written to after version `since`."""
        previous_layers = self._manifest_of(since).layers()
        return {
            partition
            for partition, layers in self.manifest.layers().items()
            if layers != previous_layers.get(partition)
        }

    def upsert(
        self, df: DataFrame, batch_id: int | None = None, notes: dict | None = None
    ) -> None:
        """Upsert `df`, whose time column must be non-null. `notes` holds small metadata values saved in the same commit."""
        notes = {**self.manifest.notes, **(notes or {}), "inputs": df.columns}
        self._commit(self.resolve(df), self.manifest.folders, batch_id, notes=notes)
        partitions_to_compact = (
            layers
            for layers in self.manifest.layers().values()
            if len(layers) > MAX_LAYERS
        )
        self._fold(
            [
                folder
                for layers in partitions_to_compact
                for folder in self._worth_folding(layers)
            ]
        )

    def compact(self) -> None:
        """Compact each partition to a single layer, so that reads need no shuffle."""
        self._fold(
            [
                folder
                for layers in self.manifest.layers().values()
                if len(layers) > 1
                for folder in layers
            ]
        )

    def _worth_folding(self, layers: list[str]) -> list[str]:
        """Select the newest layers to compact, stopping before one that is over twice their combined size.

        This size-tiered strategy limits write amplification.
        """
        sizes = [total_bytes(self.spark, f"{self.path}/{folder}") for folder in layers]
        start = len(layers) - 2
        while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        return layers[start:]

    def _fold(self, folders: list[str]) -> None:
        if to_compact := set(folders):
            self._commit(
                self._resolved(folders),
                [name for name in self.manifest.folders if name not in to_compact],
                None,
            )

    def _resolved(self, folders: list[str]) -> DataFrame:
        return self.resolve(
            self._read(folders).select(
                *quote_column_names(self.manifest.notes["inputs"])
            )
        )

    def _write(self, df: DataFrame, folder: str) -> list[str]:
        grain = self.manifest.grain
        is_date = isinstance(df.schema[self.time_column].dataType, DateType)
        date = col(self.time_column) if is_date else utc_date(self.time_column)
        output_df = df.withColumn(
            _PARTITION, date if grain == "day" else trunc(date, grain)
        )
        # Each task writes a file per partition. At finer grains, an extra shuffle avoids many small files.
        output_df = (
            output_df if grain == "month" else output_df.hint("rebalance", _PARTITION)
        )
        output_df.write.partitionBy(_PARTITION).parquet(f"{self.path}/{folder}")
        return self._span_folders(folder)


def _version_name(version: int) -> str:
    return f"v{version:010d}"
