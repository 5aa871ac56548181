"""Output tables stored as immutable, versioned Parquet directories.

``mode("overwrite")`` deletes a table before its replacement exists, so a failed job loses the data and
no job can read the table it is replacing. Instead, every write goes to a new directory
``NAME/VERSION.ATTEMPT`` and is committed only once Spark has written its ``_SUCCESS`` marker.

The directory name encodes which earlier versions it supersedes: all for a *replace*, none for an
*append*, and a range for a compaction. Every table is therefore read the same way, whichever job
wrote it. Rewriting a version supersedes the earlier attempt, which makes batch replays
idempotent. Each table supports one writer at a time.
"""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedtide.operators.frames import empty_frame
from feedtide.session import run_concurrently, get_shared_dir

# Number of directories in one size tier that triggers compaction in Table.accumulate.
MERGE_EVERY = 8

_FOLDER_NAME = re.compile(r"(\d+)\.(\d+)(?:\.since-(\d+))?")


@dataclass(frozen=True)
class Table:
    """A versioned output table. If ``schema`` is set, it reads as empty before the first write."""

    spark: SparkSession
    path: str
    schema: str | None = None
    _written: dict[str, int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def versions(self) -> dict[int, str]:
        """Return the directory of each committed version, oldest first."""
        return {entry[0]: self._folder(*entry) for entry in self._folders("*/_SUCCESS")}

    def live(self, upto: float = math.inf, since: int = 0) -> dict[int, str]:
        """Return the directories that make up the table as of version ``upto``, keyed by version."""
        folders = {}
        for version, attempt, first_version in reversed(self._folders("*/_SUCCESS")):
            if since <= version <= upto:
                folders[version], upto = (
                    self._folder(version, attempt, first_version),
                    first_version - 1,
                )
        return dict(reversed(folders.items()))

    def next_version(self) -> int:
        """Return the version after the latest committed one."""
        return max(self.versions(), default=-1) + 1

    def read(self, upto: float = math.inf, since: int = 0) -> DataFrame:
        """Read the table, optionally as of version ``upto`` or only from version ``since`` onward."""
        folders = self.live(upto, since).values()
        if folders:
            return self._load(folders, self.schema)
        if self.schema is None:
            raise FileNotFoundError(f"no finished version of the table {self.path}")
        return empty_frame(self.spark, self.schema)

    def write(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table with ``df`` as ``version`` (default: next) and read back the written rows."""
        return self._store(
            df, self.next_version() if version is None else version, 0, partition_by
        )

    def append(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``df`` as ``version`` (default: next) and read back the written rows."""
        version = self.next_version() if version is None else version
        return self._store(df, version, version, partition_by)

    def accumulate(
        self,
        df: DataFrame,
        version: int,
        shrink: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append a batch, compacting periodically so a table read by every batch has few directories.

        If ``shrink`` is given, each compaction applies it to all earlier rows. Otherwise compaction is
        size-tiered, so a row is rewritten only a logarithmic number of times.
        """
        # Also retain the second-to-last version's directories, which a reader may still be using.
        self.discard_own(keep={*self.live(version - 1), *self.live(version - 2)})
        span = 1
        while (version + 1) % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        since = 0 if shrink and span > 1 else version + 1 - span
        if since < version:
            previous_df = self.read(version - 1, since)
            df = df.unionByName(shrink(previous_df) if shrink else previous_df)
        self._store(df, version, since)

    def discard_own(self, keep: Container[int]) -> int:
        """Delete the versions written by this instance, except those in ``keep``.

        This lets a long-running job clean up its own output without touching that of other runs.
        Returns the number of directories deleted.
        """
        superseded = [
            folder for folder, version in self._written.items() if version not in keep
        ]
        for folder in superseded:
            file_system, path = self._locate(folder)
            file_system.delete(path, True)
            del self._written[folder]
        return len(superseded)

    def _store(
        self, df: DataFrame, version: int, since: int, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        attempts = [attempt for _, attempt, _ in self._folders(f"{version:08d}.*")]
        folder = self._folder(version, max(attempts, default=-1) + 1, since)
        # Partition by copies of the columns, since partition paths cannot distinguish empty strings from null.
        partition_cols = {f"by_{name}": F.col(name) for name in partition_by}
        writer = (
            df.withColumns(partition_cols)
            .write.partitionBy(*partition_cols)
            .mode("errorifexists")
        )
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(folder)
        self._written[folder] = version
        return self._load([folder], df.schema)

    def _load(self, folders, schema) -> DataFrame:
        reader = self.spark.read.option("recursiveFileLookup", "true")
        return (reader.schema(schema) if schema else reader).parquet(*folders)

    def _folder(self, version: int, attempt: int, since: int) -> str:
        return f"{self.path}/{version:08d}.{attempt}" + (
            f".since-{since}" if since else ""
        )

    def _folders(self, pattern: str) -> list[tuple[int, int, int]]:
        """Return sorted (version, attempt, first version covered) tuples for directories matching the glob."""
        file_system, glob_path = self._locate(f"{self.path}/{pattern}")
        paths = [
            status.getPath().toString()
            for status in file_system.globStatus(glob_path) or []
        ]
        names = [path.removesuffix("/_SUCCESS").rsplit("/", 1)[1] for path in paths]
        return sorted(
            tuple(map(int, m.groups("0")))
            for m in map(_FOLDER_NAME.fullmatch, names)
            if m
        )

    def _locate(self, path: str) -> tuple:
        """Return the Hadoop FileSystem and Path objects, which work on any storage Spark supports."""
        context = self.spark.sparkContext
        hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
        return (
            hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()),
            hadoop_path,
        )


class Workspace:
    """The root directory for a job's tables. Defaults to a new one under the shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = str(
            folder or f"{get_shared_dir(spark)}/feedtide-{uuid.uuid4().hex}"
        )

    def path(self, name: str) -> str:
        """Return the path of ``name`` within this workspace."""
        return f"{self.folder.rstrip('/')}/{name}"

    def child(self, name: str) -> Workspace:
        """Return a nested workspace."""
        return Workspace(self.spark, self.path(name))

    def table(self, name: str, schema: str | None = None) -> Table:
        """Return the table ``name`` in this workspace."""
        return Table(self.spark, self.path(name), schema)

    def write(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table ``name`` and read it back."""
        return self.table(name).write(df, partition_by=partition_by)

    def write_all(self, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace independent tables concurrently and read them back."""
        writes = [partial(self.table(name).write, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))

    def append_all(
        self, tables: dict[str, DataFrame], version: int
    ) -> dict[str, DataFrame]:
        """Append one batch to independent tables concurrently and read back the written rows."""
        writes = [
            partial(self.table(name).append, df, version) for name, df in tables.items()
        ]
        return dict(zip(tables, run_concurrently(self.spark, *writes)))
