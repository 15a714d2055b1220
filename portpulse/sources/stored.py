"""Crash-safe Parquet tables with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement, and its append mode duplicates
rows when a job is retried. Here, files are always written to a new directory and then committed with
a single atomic rename. Each table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import deque
from collections.abc import Callable, Collection, Iterable
from itertools import chain
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from portpulse.session import get_shuffle_partitions
from portpulse.sources.filesystem import FileSystem
from portpulse.sources.local import create_local_df

# Retention: a reader can lag by this many versions before a running writer deletes the files it is reading.
KEEP_VERSIONS = 100

# One hour of polls.
BATCHES_PER_BLOCK = 720
# A partition is compacted into one directory after this many appends.
MAX_APPENDS = 16

_BLOCK_PREFIX = "batch_block="
_BATCH_PREFIX = "batch_id="
_DATA_PREFIX = "data-"
_PARTITION_COLUMN = "part"
# Write tasks per table partition. AQE coalesces them for small partitions and splits them for large ones.
_SALT_BUCKETS = 32


def _read_folders(
    spark: SparkSession, schema: str, paths: Collection[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_local_df(spark, [], schema)
    )


class AppendOnlyTable:
    """A table with idempotent appends keyed by batch ID. Its directory is readable by any Parquet reader.

    Batches are grouped into one directory per block (a range of batch IDs). When a writer moves past a block that it
    alone wrote, it compacts the block into its last batch, so a stream leaves a few files per hour instead of per poll.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        block_batches: int = BATCHES_PER_BLOCK,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._block_batches = block_batches
        self._files = FileSystem(spark, path)
        self._columns = StructType.fromDDL(schema).names
        self._own_batches: list[int] = []

    def latest_batch(self, default: int = -1) -> int:
        """Return the latest batch ID, or ``default`` if there are no batches."""
        blocks = reversed(self._numbers(self._path, _BLOCK_PREFIX))
        return next(
            (
                batch_ids[-1]
                for block in blocks
                if (batch_ids := self._batches_in(block))
            ),
            default,
        )

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read the whole table, or a single batch that has not been compacted yet."""
        if not self._files.names(self._path):
            return _read_folders(self._spark, self._schema, [])
        directory = self._path if batch_id is None else self._folder(batch_id)
        return _read_folders(self._spark, self._schema, [directory]).select(
            *self._columns
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append the table's columns from ``df`` as ``batch_id`` (default: the next ID), unless that batch exists."""
        self._finish_merge()
        if batch_id is None:
            batch_id = self.latest_batch() + 1
        elif self.latest_batch(default=batch_id) > batch_id:
            raise ValueError(
                f"{self._path} is past batch {batch_id}: it belongs to another checkpoint."
            )
        if self._files.exists(self._folder(batch_id)):
            return
        staging_dir = f"{self._path}/_draft-{uuid.uuid4().hex}"
        block = batch_id // self._block_batches
        df.select(*self._columns).write.parquet(staging_dir)
        self._files.make_folder(self._block(block))
        self._files.rename(staging_dir, self._folder(batch_id))
        if self._own_batches and self._own_batches[0] // self._block_batches < block:
            self._merge(self._own_batches)
            self._own_batches = []
        self._own_batches.append(batch_id)

    def _merge(self, batch_ids: list[int]) -> None:
        block = batch_ids[0] // self._block_batches
        if len(batch_ids) > 1 and batch_ids == self._batches_in(block):
            staging_dir = f"{self._path}/_draft-{uuid.uuid4().hex}"
            df = _read_folders(self._spark, self._schema, [self._block(block)]).select(
                *self._columns
            )
            df.hint("rebalance").write.parquet(
                f"{staging_dir}/new/{_BATCH_PREFIX}{batch_ids[-1]}"
            )
            self._files.make_folder(f"{self._path}/_merged")
            self._files.rename(
                f"{staging_dir}/new", f"{self._path}/_merged/{_BLOCK_PREFIX}{block}"
            )
            self._files.rename(self._block(block), f"{staging_dir}/old")
            self._finish_merge()
            self._files.remove(staging_dir)

    def _finish_merge(self) -> None:
        """Move compacted blocks into place. After a crash between the two renames, the next append finishes this."""
        for name in self._files.names(f"{self._path}/_merged"):
            if not self._files.exists(f"{self._path}/{name}"):
                self._files.rename(
                    f"{self._path}/_merged/{name}", f"{self._path}/{name}"
                )

    def _numbers(self, directory: str, prefix: str) -> list[int]:
        return sorted(
            int(name.removeprefix(prefix))
            for name in self._files.names(directory, prefix)
        )

    def _batches_in(self, block: int) -> list[int]:
        return self._numbers(self._block(block), _BATCH_PREFIX)

    def _block(self, block: int) -> str:
        return f"{self._path}/{_BLOCK_PREFIX}{block}"

    def _folder(self, batch_id: int) -> str:
        return (
            f"{self._block(batch_id // self._block_batches)}/{_BATCH_PREFIX}{batch_id}"
        )


class VersionedValue:
    """A small versioned JSON value, such as a running total.

    Streaming jobs use the batch ID as the version. Each batch reads the value as it was ``before``
    that batch, so a replay produces the same result and republishing it is a no-op.
    """

    def __init__(
        self, spark: SparkSession, path: str, keep_versions: int = KEEP_VERSIONS
    ) -> None:
        self._path = path
        self._keep_versions = keep_versions
        self._files = FileSystem(spark, path)
        self._written: deque[str] = deque()

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest version (below ``before``, if given), or None if there is none."""
        versions = (
            int(name.removesuffix(".json")) for name in self._files.names(self._path)
        )
        return max(
            (version for version in versions if before is None or version < before),
            default=None,
        )

    def is_published(self, version: int) -> bool:
        """Return whether ``version`` is already the latest. Raise if it is older, since that cannot be a replay."""
        latest = self.latest_version()
        if latest is not None and version < latest:
            raise ValueError(
                f"{self._path} is at version {latest}, past {version}: it belongs to another checkpoint."
            )
        return version == latest

    def read(self, before: int | None = None, default: Any = None) -> Any:
        """Read the latest value (below version ``before``, if given), or return ``default`` if there is none."""
        version = self.latest_version(before)
        return (
            default
            if version is None
            else json.loads(self._files.read_text(self._file(version)))
        )

    def publish(self, value: Any, version: int) -> None:
        """Commit ``value`` as ``version`` and delete expired versions written by this instance."""
        if not self.is_published(version):
            self._files.write_text(self._file(version), json.dumps(value))
            self._written.append(self._file(version))
            while len(self._written) > self._keep_versions + 1:
                self._files.remove(self._written.popleft())

    def _file(self, version: int) -> str:
        return f"{self._path}/{version}.json"


class VersionedTable:
    """A versioned table that supports appends, full overwrites and partition overwrites.

    Each version is a manifest of the Parquet directories in each partition. ``partition_by`` is a non-null,
    low-cardinality integer expression, such as a row's day. ``schema`` is only required to read the table
    before its first version.

    A long-running writer deletes its own directories once ``keep_versions`` newer versions no longer
    reference them. Data from earlier runs is never deleted; see ``unused_folders``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Column | None = None,
        keep_versions: int = KEEP_VERSIONS,
    ) -> None:
        self._spark = spark
        self._path = path
        self._schema = schema
        self._partition_by = partition_by
        self._keep_versions = keep_versions
        self._files = FileSystem(spark, path)
        self._versions = VersionedValue(spark, f"{path}/versions", keep_versions)
        self._last_needed_by: dict[str, int] = {}

    def latest_version(self) -> int | None:
        """Return the latest version, or None if there is none."""
        return self._versions.latest_version()

    def partitions(self, before: int | None = None) -> set[int]:
        """Return the keys of the non-empty partitions."""
        return set(self._describe(before)[1])

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct partition keys in ``df``."""
        return {row[0] for row in df.select(self._partition_by).distinct().collect()}

    def read(
        self, partitions: Collection[int] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, or only ``partitions``, at the latest version (below ``before``, if given)."""
        schema, partition_dirs = self._describe(before)
        if schema is None:
            raise FileNotFoundError(f"No table has been published at {self._path}.")
        selected = chain(
            *(
                dirs
                for key, dirs in partition_dirs.items()
                if partitions is None or key in partitions
            )
        )
        return _read_folders(
            self._spark, schema, [f"{self._path}/{directory}" for directory in selected]
        )

    def publish(
        self,
        df: DataFrame,
        replacing: Collection[int] | None = None,
        version: int | None = None,
        carried: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with ``df``. Given ``replacing``, overwrite only those partitions and the ones written.

        Streaming jobs pass the batch ID as ``version``, which makes a replayed batch a no-op.
        ``carried`` holds existing rows to retain, filtered from ``read``. Already partitioned, they skip the shuffle.
        """
        self._publish(
            df,
            version,
            lambda key, written: replacing is None or key in replacing or written,
            carried,
        )

    def append(
        self,
        df: DataFrame,
        partitions: Collection[int],
        version: int,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Append ``df``, whose rows belong to ``partitions``, keeping the existing files.

        A partition with ``MAX_APPENDS`` directories is rewritten as one, applying ``compact`` to its existing rows.
        """
        partition_dirs = self._describe(before=version)[1]
        keys_to_compact = {
            key for key in partitions if len(partition_dirs.get(key, ())) >= MAX_APPENDS
        }
        if keys_to_compact:
            compacted_df = compact(self.read(keys_to_compact, before=version))
            df = df.select(*compacted_df.columns).unionByName(compacted_df)
        self._publish(df, version, lambda key, _: key in keys_to_compact)

    def reclaim(self) -> None:
        """Delete this instance's data that the latest version does not reference. Older versions become unreadable."""
        for directory in self._unused(
            chain(*self._describe()[1].values()), self._last_needed_by
        ):
            self._files.remove(directory)

    def unused_folders(self, keep_previous: bool = True) -> list[str]:
        """List the directories that the latest version does not reference, which can be deleted between runs.

        A stream may replay its last batch, so ``keep_previous`` also excludes the previous version's directories.
        """
        versions = (
            self._describe(before)[1].values()
            for before in (None, self.latest_version())[: 1 + keep_previous]
        )
        return self._unused(
            chain(*chain(*versions)), self._files.names(self._path, _DATA_PREFIX)
        )

    def _unused(self, referenced: Iterable[str], data_dirs: Iterable[str]) -> list[str]:
        """Return the paths of the ``data_dirs``, or of their partition subdirectories, that are not ``referenced``."""
        referenced, unused = set(referenced), []
        for data_dir in sorted(set(data_dirs) - referenced):
            subdirs = {
                f"{data_dir}/{name}"
                for name in self._files.names(f"{self._path}/{data_dir}")
            }
            unused += (
                sorted(subdirs - referenced) if subdirs & referenced else [data_dir]
            )
        return [f"{self._path}/{directory}" for directory in unused]

    def _publish(
        self,
        df: DataFrame,
        version: int | None,
        is_replaced: Callable[[int, bool], bool],
        carried: DataFrame | None = None,
    ) -> None:
        """Commit a version, dropping a partition's existing directories if ``is_replaced(key, has_new_rows)``."""
        if version is None:
            latest = self.latest_version()
            version = 0 if latest is None else latest + 1
        elif self._versions.is_published(version):
            return
        if self._schema is not None:
            df = df.select(*StructType.fromDDL(self._schema).names)
        data_dir = f"{_DATA_PREFIX}{version}-{uuid.uuid4().hex}"
        written = self._write(df, data_dir, carried)
        partition_dirs = {
            key: dirs
            for key, dirs in self._describe()[1].items()
            if not is_replaced(key, key in written)
        }
        partition_dirs |= {
            key: [*partition_dirs.get(key, ()), directory]
            for key, directory in written.items()
        }
        self._versions.publish(
            {"schema": df.schema.toNullable().toDDL(), "folders": partition_dirs},
            version,
        )
        self._last_needed_by[data_dir] = version
        self._remove_own_leftovers(
            version, _top_folders(chain(*partition_dirs.values()))
        )

    def _describe(
        self, before: int | None = None
    ) -> tuple[str | None, dict[int, list[str]]]:
        manifest = self._versions.read(
            before, default={"schema": self._schema, "folders": {}}
        )
        return manifest["schema"], {
            int(key): dirs for key, dirs in manifest["folders"].items()
        }

    def _write(
        self, df: DataFrame, data_dir: str, carried: DataFrame | None
    ) -> dict[int, str]:
        target = f"{self._path}/{data_dir}"
        if self._partition_by is None:
            (df if carried is None else df.unionByName(carried)).write.parquet(target)
            return {0: data_dir}
        output_df = df.withColumn(_PARTITION_COLUMN, self._partition_by)
        if get_shuffle_partitions(self._spark) > _SALT_BUCKETS:
            # Rebalance on a salted key; otherwise every task would write a small file to every partition.
            salted_df = output_df.withColumn(
                "_salt", F.pmod(F.hash(*df.columns), _SALT_BUCKETS)
            )
            output_df = salted_df.hint("rebalance", _PARTITION_COLUMN, "_salt").drop(
                "_salt"
            )
        if carried is not None:
            output_df = output_df.unionByName(
                carried.withColumn(_PARTITION_COLUMN, self._partition_by)
            )
        output_df.write.partitionBy(_PARTITION_COLUMN).parquet(target)
        return {
            int(name.partition("=")[2]): f"{data_dir}/{name}"
            for name in self._files.names(target)
        }

    def _remove_own_leftovers(self, version: int, referenced: Collection[str]) -> None:
        for data_dir, last_referenced_version in list(self._last_needed_by.items()):
            if data_dir in referenced:
                self._last_needed_by[data_dir] = version
            elif last_referenced_version < version - self._keep_versions:
                self._files.remove(f"{self._path}/{data_dir}")
                del self._last_needed_by[data_dir]


def _top_folders(dirs: Iterable[str]) -> set[str]:
    return {directory.partition("/")[0] for directory in dirs}


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``df`` and read it back."""
    table = VersionedTable(df.sparkSession, path)
    table.publish(df)
    return table.read()


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current contents of a versioned table, an append-only table or plain Parquet files."""
    if not FileSystem(spark, path).names(path):
        raise FileNotFoundError(f"Nothing has been written to {path}.")
    table = VersionedTable(spark, path)
    return (
        spark.read.parquet(path).drop("batch_block", "batch_id")
        if table.latest_version() is None
        else table.read()
    )
