"""Append-only versioned storage with atomic commits, so an interrupted job never exposes a partial write.

Every write goes to a new directory and becomes visible only once its commit marker file exists.
No version is ever renamed, overwritten or deleted, so this is also safe on object stores.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyrank.operators.joins import Lookup

_COMMIT_MARKER = "_FINISHED"
_POINTER_FILE = "CURRENT"
_KEY_BUCKETS = 16_384


class ConcurrentWriteError(RuntimeError):
    """Raised when two jobs have written the same version."""


def literally(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class VersionedFolder:
    """Versioned output of any format. Versions are numbered from 0, each in a subdirectory of ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def versions(self, version_filter: Iterable[int] | None = None) -> dict[int, str]:
        """Map each committed version to its directory, oldest first, optionally limited to ``version_filter``."""
        prefix = (
            ""
            if version_filter is None
            else "{" + ",".join(f"{version:010d}" for version in version_filter) + "}-"
        )
        markers = (
            self._files.globStatus(
                self._hadoop_path(f"{literally(self.path)}/{prefix}*/{_COMMIT_MARKER}")
            )
            or []
        )
        version_dirs = sorted(
            marker.getPath().getParent().toString() for marker in markers
        )
        versions = {
            int(version_dir.rsplit("/", 1)[1].split("-")[0]): version_dir
            for version_dir in version_dirs
        }
        if len(versions) < len(version_dirs):
            raise ConcurrentWriteError(f"{self.path} holds a version twice")
        return versions

    def latest(self, as_of: int | None = None) -> dict[int, str]:
        """Like `versions`, but return only the latest version at or before ``as_of``, if there is one."""
        if as_of is not None and (exact_match := self.versions([as_of])):
            return exact_match
        candidates = [
            entry
            for entry in self.versions().items()
            if as_of is None or entry[0] <= as_of
        ]
        return dict(candidates[-1:])

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 if there is none."""
        return max(self.versions(), default=-1) + 1

    def commit(self, version: int, write_fn: Callable[[str], None]) -> str:
        """Write and commit ``version`` with ``write_fn``, unless it exists. On a conflict, the later writer fails."""
        version_dir = self.versions([version]).get(version)
        if version_dir is None:
            version_dir = f"{self.path}/{version:010d}-{uuid.uuid4().hex}"
            write_fn(version_dir)
            if self.versions([version]):
                raise ConcurrentWriteError(
                    f"another job has finished version {version} of {self.path}"
                )
            self._files.create(
                self._hadoop_path(f"{version_dir}/{_COMMIT_MARKER}")
            ).close()
        return version_dir

    def point_to_latest(self) -> None:
        """Write the latest version's directory name to the ``CURRENT`` file, a stable path for downstream consumers."""
        (version_dir,) = self.latest().values()
        with closing(
            self._files.create(self._hadoop_path(f"{self.path}/{_POINTER_FILE}"))
        ) as pointer_file:
            pointer_file.write(version_dir.rsplit("/", 1)[1].encode())


class VersionedTable(VersionedFolder):
    """A Parquet table whose versions can be read individually as snapshots or together as an append-only log."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        super().__init__(spark, path)
        self.schema = StructType.fromDDL(schema)

    def write(self, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as ``version`` and return that version's rows. Writing a committed version again is a no-op."""
        return self.scan(
            [self.commit(version, df.select(*self.schema.names).write.parquet)]
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the latest committed version at or before ``as_of``. The result is empty if there is none."""
        return self.scan(self.latest(as_of).values())

    def read_all(self) -> DataFrame:
        """Read the rows of all committed versions."""
        return self.scan(self.versions().values())

    def scan(self, version_dirs: Iterable[str]) -> DataFrame:
        """Read the rows in the given version directories."""
        return self.spark.read.schema(self.schema).parquet(
            *map(literally, version_dirs)
        )


class KeyedTable:
    """A merge-on-read table with one row per key, where an upsert writes only the changed rows.

    Reads keep the latest row for each key. A full snapshot every ``snapshot_every`` versions bounds
    the number of change sets to merge. Rows are sorted by a hash bucket of their key, so a lookup
    of a few keys skips the Parquet row groups and pages of all other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        snapshot_every: int = 20,
    ):
        self.keys = list(keys)
        self.changes = VersionedTable(
            spark, f"{path}/changes", f"{schema}, _version bigint, _bucket int"
        )
        self._snapshots = VersionedTable(
            spark, f"{path}/snapshots", f"{schema}, _version bigint, _bucket int"
        )
        self._snapshot_every = snapshot_every
        self._bucket = f"int(pmod(xxhash64({', '.join(keys)}), {_KEY_BUCKETS}))"

    def upsert(self, df: DataFrame, version: int) -> DataFrame:
        """Insert or replace the rows of ``df``, which must have unique keys, and return them as stored."""
        committed_rows = self.changes.write(
            self._in_buckets(df.withColumn("_version", F.expr(f"{version}L"))), version
        )
        if (version + 1) % self._snapshot_every == 0:
            self._snapshots.write(
                self._in_buckets(self._latest_rows(version, None)), version
            )
        return committed_rows.drop("_version", "_bucket")

    def read(
        self, as_of: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table at version ``as_of``, optionally filtered to the keys in ``matching``."""
        return self._latest_rows(as_of, matching).drop("_version", "_bucket")

    def _in_buckets(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn("_bucket", F.expr(self._bucket))
            .repartition("_bucket")
            .sortWithinPartitions("_bucket")
        )

    def _only_keys(self, df: DataFrame, matching: DataFrame) -> DataFrame:
        keys = matching.select(
            *(F.col(key).cast(df.schema[key].dataType) for key in self.keys)
        )
        key_lookup = Lookup.of(
            keys, buckets=f"concat_ws(',', collect_set({self._bucket}))"
        )
        buckets = key_lookup.measured["buckets"]
        if buckets.count(",") < _KEY_BUCKETS // 4:
            df = df.where(f"_bucket IN ({buckets or 'NULL'})")
        return df.join(key_lookup.join_side, self.keys, "left_semi")

    def _latest_rows(self, as_of: int | None, matching: DataFrame | None) -> DataFrame:
        latest_version = max(self.changes.latest(as_of), default=-1)
        snapshot = self._snapshots.latest(
            latest_version - (latest_version + 1) % self._snapshot_every
        )
        changes_since_snapshot = self.changes.versions(
            range(max(snapshot, default=-1) + 1, latest_version + 1)
        )
        version_dirs = [*snapshot.values(), *changes_since_snapshot.values()]
        df = self.changes.scan(version_dirs)
        if version_dirs and matching is not None:
            df = self._only_keys(df, matching)
        if len(version_dirs) > 1:
            value_struct = F.struct(
                *(name for name in df.columns if name not in self.keys)
            )
            latest_per_key = df.groupBy(*self.keys).agg(
                F.max_by(value_struct, "_version").alias("latest")
            )
            df = latest_per_key.select(*self.keys, "latest.*")
        return df.select(*self.changes.schema.names)
