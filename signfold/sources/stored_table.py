"""A versioned Parquet table with atomic commits that needs no table format on the classpath."""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from signfold.plans.combine import union_all
from signfold.plans.limits import (
    estimate_input_bytes,
    get_shuffle_partitions,
    get_max_task_rows,
)
from signfold.plans.skew import salted_join
from signfold.sources.filesystem import HadoopPath

MAX_DELTAS = 16

_BYTES_PER_ROW = 32
_MAX_SHARDS_PER_PARTITION = 4
_SHARD = "_shard"
_MARKER = re.compile(
    r"(?P<name>(?P<version>\d+)-(?:(?P<snapshot>snapshot)|delta|since(?P<since>\d+))"
    r"-[0-9a-f]+(?:-(?P<n_shards>\d+))?)\.done"
)


class _TableCommit(NamedTuple):
    """A committed subdirectory covering versions ``since`` through ``version``, inclusive."""

    version: int
    since: int
    n_shards: int
    name: str


class VersionedTable:
    """A merge-on-read Parquet table made up of the latest snapshot and subsequent deltas.

    Each write goes to a new subdirectory and is committed by a sibling ``.done`` marker, so an
    interrupted write leaves either the old or the new version intact. Writing an existing version
    is a no-op, which makes micro-batch replays idempotent. Concurrent writers are not supported.

    Large writes are hash-partitioned into shards on the lookup columns, so key lookups read only
    the relevant shards. Deltas are compacted once there are more than `MAX_DELTAS`. To limit write
    amplification, an older commit is included only if it is no larger than those being compacted.

    Args:
        schema: The table schema as a DDL string.
        key: The primary key columns, required for `upsert`.
        lookup: The columns used for lookups. Defaults to ``key``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str] = (),
        lookup: Sequence[str] | None = None,
    ):
        self._spark = spark
        self._folder = HadoopPath(spark, path)
        self._schema = StructType.fromDDL(
            f"{schema}, _version bigint, _deleted boolean"
        )
        self._columns = self._schema.names[:-2]
        self._key = list(key)
        self._lookup = list(key if lookup is None else lookup)
        self._own_writes: set[str] = set()

    def version(self) -> int:
        """Return the latest committed version, or -1 if there are no commits."""
        commits = self._current_writes()
        return commits[0].version if commits else -1

    def read(
        self, *, before: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as a DataFrame.

        Args:
            before: Read the table as it was before this version was committed.
            matching: Distinct column values to filter on. Only matching rows are returned. If
                the columns include the lookup columns, unrelated shards are pruned.
        """
        rows = self._merged(self._current_writes(before), matching)
        return rows.filter(~F.col("_deleted")).select(*self._columns)

    def replace(self, rows: DataFrame, *, version: int | None = None) -> None:
        """Overwrite the table with ``rows``."""
        self._write(self._present(rows), "snapshot", version)

    def append(self, rows: DataFrame, *, version: int | None = None) -> None:
        """Append rows to a table that has no primary key."""
        if self._key:
            raise ValueError("a table with a key is changed with upsert")
        self._write_changes(self._present(rows), version)

    def upsert(
        self,
        rows: DataFrame,
        *,
        deleted: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deleted``. Each key may appear only once."""
        if not self._key:
            raise ValueError("a table without a key is changed with append or replace")
        changes = self._present(rows)
        if deleted is not None:
            tombstones = deleted.select(*self._key, F.lit(True).alias("_deleted"))
            changes = union_all([changes, tombstones])
        self._write_changes(changes, version)

    def superseded(self) -> list[str]:
        """List the subdirectories no longer needed to read the table or replay its last commit.

        They are retained by default because readers may still be using an older version.
        """
        return [
            (self._folder / commit.name).path for commit in self._superseded_writes()
        ]

    def drop_superseded(self) -> None:
        """Delete the `superseded` subdirectories that were written by this instance."""
        for commit in self._superseded_writes():
            if commit.name in self._own_writes:
                (self._folder / f"{commit.name}.done").delete()
                (self._folder / commit.name).delete()

    def _present(self, rows: DataFrame) -> DataFrame:
        return rows.select(*self._columns, F.lit(False).alias("_deleted"))

    def _merged(
        self, commits: Sequence[_TableCommit], matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the latest row per key across the given commits, including tombstones."""
        reader = self._spark.read.schema(self._schema)
        rows = reader.parquet(*self._paths(commits, matching), recursiveFileLookup=True)
        if matching is not None and commits:
            is_full_key = set(matching.columns) == set(self._key)
            hot_keys = {} if is_full_key else None
            rows = salted_join(rows, matching, matching.columns, "left_semi", hot_keys)
        if self._key and len(commits) > 1:
            value_cols = [
                name for name in [*self._columns, "_deleted"] if name not in self._key
            ]
            rows = rows.groupBy(*self._key).agg(
                *[F.max_by(name, "_version").alias(name) for name in value_cols]
            )
        return rows.select(*self._columns, "_deleted")

    def _paths(
        self, commits: Sequence[_TableCommit], matching: DataFrame | None
    ) -> list[str]:
        max_shards = max((commit.n_shards for commit in commits), default=1)
        can_prune = matching is not None and set(self._lookup) <= set(matching.columns)
        if max_shards == 1 or not self._lookup or not can_prune:
            return [(self._folder / commit.name).literal for commit in commits]
        # Shard counts are powers of two, so shard ids for smaller counts can be derived by modulo.
        shard_ids = [
            shard
            for (shard,) in matching.select(self._shard(max_shards))
            .distinct()
            .collect()
        ]
        paths = []
        for commit in commits:
            commit_dir = self._folder / commit.name
            partition_names = {
                f"{_SHARD}={shard % commit.n_shards}" for shard in shard_ids
            }
            shard_dirs = [
                commit_dir / name
                for name in commit_dir.names()
                if name in partition_names
            ]
            paths += [
                directory.literal
                for directory in (shard_dirs if commit.n_shards > 1 else [commit_dir])
            ]
        return paths

    def _shard(self, n_shards: int) -> Column:
        lookup_cols = [
            F.col(name).cast(self._schema[name].dataType) for name in self._lookup
        ]
        return F.pmod(F.xxhash64(*lookup_cols), F.lit(n_shards))

    def _write_changes(self, changes: DataFrame, version: int | None) -> None:
        commits = self._current_writes()
        if len(commits) <= MAX_DELTAS:
            self._write(changes, "delta", version)
            return
        commits_to_compact = commits[: MAX_DELTAS // 2]
        for older_commit in commits[len(commits_to_compact) :]:
            if older_commit.n_shards > sum(
                commit.n_shards for commit in commits_to_compact
            ):
                break
            commits_to_compact.append(older_commit)
        existing_rows = self._merged(commits_to_compact)
        if self._key:
            existing_rows = existing_rows.join(
                changes.select(*self._key), self._key, "left_anti"
            )
        rows = existing_rows.unionByName(changes)
        if commits_to_compact == commits:
            self._write(rows.filter(~F.col("_deleted")), "snapshot", version)
        else:
            self._write(rows, f"since{commits_to_compact[-1].since}", version)

    def _write(self, rows: DataFrame, commit_type: str, version: int | None) -> None:
        latest_version = self.version()
        if version is None:
            version = latest_version + 1
        if version <= latest_version:
            return
        n_shards = self._shard_count(rows)
        commit_name = f"{version:012d}-{commit_type}-{uuid.uuid4().hex}-{n_shards}"
        versioned_rows = rows.withColumn("_version", F.lit(version)).to(self._schema)
        writer = versioned_rows.write
        if n_shards > 1 and self._lookup:
            sharded_rows = versioned_rows.withColumn(
                _SHARD, self._shard(n_shards)
            ).hint("rebalance", _SHARD)
            writer = sharded_rows.write.partitionBy(_SHARD)
        writer.parquet((self._folder / commit_name).path)
        (self._folder / f"{commit_name}.done").make_file()
        self._own_writes.add(commit_name)

    def _shard_count(self, rows: DataFrame) -> int:
        """Derive a power-of-two shard count from input size. It is also a proxy for commit size."""
        estimated_shards = estimate_input_bytes(rows) // (
            _BYTES_PER_ROW * get_max_task_rows(self._spark)
        )
        max_shards = _MAX_SHARDS_PER_PARTITION * get_shuffle_partitions(self._spark)
        return 1 << (max(1, min(estimated_shards, max_shards)).bit_length() - 1)

    def _all_writes(self) -> list[_TableCommit]:
        """List all commits, oldest first."""
        commits = []
        for marker in filter(None, map(_MARKER.fullmatch, self._folder.names())):
            version = int(marker["version"])
            since = 0 if marker["snapshot"] else int(marker["since"] or version)
            commits.append(
                _TableCommit(
                    version, since, int(marker["n_shards"] or 1), marker["name"]
                )
            )
        return commits

    def _current_writes(self, before: int | None = None) -> list[_TableCommit]:
        """List the commits not superseded by a later commit, newest first."""
        commits = []
        for commit in reversed(self._all_writes()):
            if before is None or commit.version < before:
                commits.append(commit)
                before = commit.since
        return commits

    def _superseded_writes(self) -> list[_TableCommit]:
        required_commits = {
            *self._current_writes(),
            *self._current_writes(before=self.version()),
        }
        return [
            commit for commit in self._all_writes() if commit not in required_commits
        ]
