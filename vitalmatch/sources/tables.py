"""Parquet tables with atomic commits, so an interrupted job leaves either the old or new version.

Each write goes to a new directory and becomes visible only once a small commit file references it.
Nothing is overwritten, so concurrent readers are unaffected. A table supports one writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vitalmatch.operators.joins import join_summary, union_all, anti_join
from vitalmatch.sources.catalog import replace_catalog_table
from vitalmatch.sources.filesystem import Location

# After this many appends and merges, the next one compacts the table to keep reads cheap.
MAX_CHANGES = 8

_COMMITS_DIR = "_commits"
_DELETE_MARKER_COLUMN = "_is_deleted_key"

Audit = Callable[[DataFrame], None]

# Data directories created by this process, oldest first.
_local_writes: list[str] = []


@dataclass(frozen=True)
class Commit:
    """Metadata for a completed write: a full snapshot, or a delta on the previous commit."""

    number: int
    folder: str
    schema: dict
    is_whole: bool
    key: Sequence[str]
    tag: str | None


class Table:
    """A versioned Parquet table. Each write takes an optional ``tag`` recording its provenance."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._root = Location(spark, path)

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return bool(self._commit_names())

    @property
    def tag(self) -> str | None:
        """The tag of the latest commit."""
        commit_names = self._commit_names()
        return self._read_commit(commit_names[-1]).tag if commit_names else None

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        commits = self._live_commits()
        if not commits:
            raise FileNotFoundError(f"no table has been written at {self._root}")
        return self._scan(commits[0]) if len(commits) == 1 else self._combine(commits)

    def replace(
        self, rows: DataFrame, tag: str | None = None, audit: Audit | None = None
    ) -> DataFrame:
        """Replace all rows and return a DataFrame backed by the new files.

        ``audit`` is called on the written data before the commit and can abort it by raising.
        """
        commit = self._write(rows, is_whole=True, key=(), tag=tag)
        staged_df = self._scan(commit)
        if audit:
            audit(staged_df)
        self._record(commit)
        return staged_df

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append rows incrementally, writing only the new data."""
        self._change(rows, None, tag)

    def merge(
        self, delete_keys: DataFrame, new_rows: DataFrame, tag: str | None = None
    ) -> None:
        """Delete existing rows that match ``delete_keys`` (null-safe) and insert ``new_rows``.

        Only the keys and the new rows are written.
        """
        self._change(new_rows, delete_keys.distinct(), tag)

    def publish(self, name: str) -> None:
        """Create or replace the catalog table ``name`` with the current snapshot.

        A table already published with the same columns is repointed, so readers see no downtime.
        """
        if len(self._live_commits()) != 1:
            self.replace(self.read(), self.tag)
        (commit,) = self._live_commits()
        path = str(self._root / commit.folder)
        replace_catalog_table(self._spark, name, path, self._scan(commit).schema)

    def drop_superseded(self, keep: int = 1) -> None:
        """Delete superseded versions written by this process, retaining the newest ``keep``.

        Versions from earlier runs are never deleted here; :meth:`unused_folders` lists them.
        """
        superseded_paths = sorted(
            set(self.unused_folders()) & set(_local_writes), key=_local_writes.index
        )
        for path in superseded_paths[: max(len(superseded_paths) - keep, 0)]:
            Location(self._spark, path).remove()
            _local_writes.remove(path)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted data directories, for the site's retention policy."""
        live_folders = {commit.folder for commit in self._live_commits()} | {
            _COMMITS_DIR
        }
        return [
            str(self._root / name)
            for name in self._root.names()
            if name not in live_folders
        ]

    def _change(
        self, rows: DataFrame, delete_keys: DataFrame | None, tag: str | None
    ) -> None:
        n_live_commits = len(self._live_commits())
        if n_live_commits == 0:
            self.replace(rows, tag)
        elif n_live_commits > MAX_CHANGES:
            retained_df = (
                self.read()
                if delete_keys is None
                else anti_join(self.read(), delete_keys)
            )
            self.replace(retained_df.unionByName(rows), tag)
        elif delete_keys is None:
            self._record(self._write(rows, is_whole=False, key=(), tag=tag))
        else:
            delta_df = rows.withColumn(_DELETE_MARKER_COLUMN, F.lit(False)).unionByName(
                delete_keys.withColumn(_DELETE_MARKER_COLUMN, F.lit(True)),
                allowMissingColumns=True,
            )
            self._record(
                self._write(delta_df, is_whole=False, key=delete_keys.columns, tag=tag)
            )

    def _combine(self, commits: list[Commit]) -> DataFrame:
        """Merge commits on read, using a single join to drop rows deleted by a later commit."""
        inserts, deletes_by_key = [], defaultdict(list)
        for commit in commits:
            commit_df = self._scan(commit).withColumn("_written", F.lit(commit.number))
            if commit.key:
                deletes_by_key[tuple(commit.key)].append(
                    commit_df.filter(_DELETE_MARKER_COLUMN)
                )
                commit_df = commit_df.filter(~F.col(_DELETE_MARKER_COLUMN)).drop(
                    _DELETE_MARKER_COLUMN
                )
            inserts.append(commit_df)
        df = union_all(inserts)
        for key, deletes in deletes_by_key.items():
            latest_deletes = (
                union_all(deletes)
                .groupBy(*key)
                .agg(F.max("_written").alias("_deleted"))
            )
            joined_df = join_summary(df, latest_deletes, key, "left")
            df = joined_df.filter("_deleted IS NULL OR _deleted <= _written").drop(
                "_deleted"
            )
        return df.drop("_written")

    def _write(
        self, rows: DataFrame, is_whole: bool, key: Sequence[str], tag: str | None
    ) -> Commit:
        commit_names = self._commit_names()
        version = int(commit_names[-1].removesuffix(".json")) + 1 if commit_names else 1
        folder = f"v{version}-{uuid4().hex[:8]}"
        rows.write.parquet(path := str(self._root / folder))
        _local_writes.append(path)
        return Commit(version, folder, rows.schema.jsonValue(), is_whole, key, tag)

    def _scan(self, commit: Commit) -> DataFrame:
        schema = StructType.fromJson(commit.schema)
        return self._spark.read.schema(schema).parquet(str(self._root / commit.folder))

    def _record(self, commit: Commit) -> None:
        commit_file = self._root / f"{_COMMITS_DIR}/{commit.number:010}.json"
        commit_file.write_bytes(json.dumps(asdict(commit)).encode())

    def _commit_names(self) -> list[str]:
        return [
            name
            for name in (self._root / _COMMITS_DIR).names()
            if name.endswith(".json")
        ]

    def _read_commit(self, name: str) -> Commit:
        return Commit(
            **json.loads((self._root / f"{_COMMITS_DIR}/{name}").read_bytes())
        )

    def _live_commits(self) -> list[Commit]:
        """Return the latest full snapshot commit and all later delta commits, oldest first."""
        commits: list[Commit] = []
        for name in reversed(self._commit_names()):
            commits.insert(0, self._read_commit(name))
            if commits[0].is_whole:
                break
        return commits
