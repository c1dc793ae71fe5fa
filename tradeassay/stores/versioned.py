"""A versioned Parquet table with atomic commits, so a failed write cannot corrupt it.

Each write goes to a new directory and becomes visible only once its empty commit marker exists.
Write cost is proportional to the rows written, and rewriting a committed version is a no-op, which
makes batch restarts and micro-batch replays idempotent. Only one writer at a time is supported.
Nothing is ever deleted.

Small directories are compacted into larger ones, and markers are partitioned by version prefix,
so a read lists and opens only a few dozen directories regardless of the table's history length.
"""

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import LongType, StructField, StructType

from tradeassay.scaling.ranking import latest
from tradeassay.scaling.skew import filter_by_keys
from tradeassay.sources import files, storage

# Within a version, a merger or snapshot commit sorts after the changes it compacts.
_CHANGES = "changes"
_MERGER = "merger"
_SNAPSHOT = "snapshot"
# Markers are stored in nested directories named after version prefixes of these lengths.
_DIGITS, _SHELVES = 12, (8, 10)
_VERSION_COLUMN = "_version"
_DEFINITION_FILE = "table.json"


class _Commit(NamedTuple):
    """A data directory covering versions from ``since`` (exclusive) to ``version`` (inclusive)."""

    version: int
    kind: str
    since: int
    folder: str

    @classmethod
    def named(cls, folder: str) -> "_Commit":
        version, kind, since, _ = folder.split(".")
        return cls(int(version), kind, int(since), folder)


class VersionedTable:
    """A versioned table that upserts rows if it has a key and appends them otherwise."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        compact_after: int = 32,
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.compact_after = compact_after

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "VersionedTable":
        """Open an existing table using its stored schema and key."""
        definition = json.loads(storage.read_text(spark, f"{path}/{_DEFINITION_FILE}"))
        return cls(
            spark, path, StructType.fromJson(definition["schema"]), definition["key"]
        )

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if the table has no commits."""
        return next((commit.version for commit in self._newest_first()), -1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest."""
        commits = self._live_commits(version)
        snapshot_commits = [commit for commit in commits if commit.kind == _SNAPSHOT]
        change_commits = [commit for commit in commits if commit.kind == _CHANGES]
        if not self.key or len(commits) < 2:
            return self._load(commits).drop(_VERSION_COLUMN)
        changes_df = self._load(change_commits)
        df = (
            latest(changes_df, self.key, [_VERSION_COLUMN])
            if len(change_commits) > 1
            else changes_df
        )
        if snapshot_commits:
            unchanged_df = self._load(snapshot_commits).join(
                changes_df.select(self.key), self.key, "left_anti"
            )
            df = unchanged_df.unionByName(df)
        return df.select(self.schema.names)

    def lookup(self, keys_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Return the current rows for the keys in ``keys_df``, without merging the whole table.

        Pass ``by`` to match on a subset of the key columns.
        """
        commits = self._live_commits()
        df = self._load(commits)
        if commits:
            df = filter_by_keys(df, keys_df, by or self.key)
        if len(commits) > 1:
            df = latest(df, self.key, [_VERSION_COLUMN])
        return df.select(self.schema.names)

    def read_changes(self, after: int) -> DataFrame:
        """Return the rows written by ``add`` in versions greater than ``after``."""
        newer_commits = takewhile(
            lambda commit: commit.version > after, self._newest_first()
        )
        return self._load(
            [commit for commit in newer_commits if commit.kind == _CHANGES]
        ).drop(_VERSION_COLUMN)

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table with ``rows``, unless ``version`` is already committed."""
        self._commit_once(rows, version, _SNAPSHOT)

    def add(self, rows: DataFrame, version: int | None = None) -> None:
        """Upsert or append ``rows``, unless ``version`` is already committed.

        For a keyed table, ``rows`` must contain at most one row per non-null key.
        """
        self._commit_once(rows, version, _CHANGES)
        live_commits = self._live_commits()
        if len(live_commits) <= self.compact_after:
            return
        if self.key:
            self.compact()
        else:
            self._merge_recent(
                [commit for commit in live_commits if commit.kind != _SNAPSHOT]
            )

    def compact(self) -> None:
        """Compact the live commits into one snapshot to reduce merge-on-read cost."""
        if len(self._live_commits()) > 1:
            self._commit(self.read(), self.version, _SNAPSHOT, since=-1)

    def superseded_folders(self) -> list[str]:
        """List the directories from old versions and failed writes that ``read`` no longer needs."""
        live_commits = self._live_commits()
        if not live_commits:
            return []
        live_folders = {commit.folder for commit in live_commits}
        return [
            f"{self.path}/data/{candidate.folder}"
            for candidate in map(
                _Commit.named, storage.list_names(self.spark, f"{self.path}/data")
            )
            if candidate.folder not in live_folders
            and candidate.version < live_commits[-1].version
        ]

    def _commit_once(self, rows: DataFrame, version: int | None, kind: str) -> None:
        current_version = self.version
        if current_version < 0:
            definition = {"schema": self.schema.jsonValue(), "key": self.key}
            storage.write_text(
                self.spark, f"{self.path}/{_DEFINITION_FILE}", json.dumps(definition)
            )
        if version is None or version > current_version:
            self._commit(
                rows,
                current_version + 1 if version is None else version,
                kind,
                since=current_version,
            )

    def _merge_recent(self, commits: Sequence[_Commit]) -> None:
        """Compact the most recent commits into one.

        A commit triggers a rewrite only once later commits span at least as many versions as it does.
        """
        latest_version = commits[-1].version
        for index, commit in enumerate(commits):
            if commit.version - commit.since <= latest_version - commit.version:
                self._commit(
                    self._load(commits[index:]), latest_version, _MERGER, commit.since
                )
                return

    def _commit(self, rows: DataFrame, version: int, kind: str, since: int) -> None:
        folder = f"{version:0{_DIGITS}d}.{kind}.{since}.{uuid.uuid4().hex}"
        versioned_df = rows.select(
            *self.schema.names, lit(version).cast("bigint").alias(_VERSION_COLUMN)
        )
        versioned_df.write.parquet(f"{self.path}/data/{folder}")
        prefix_path = "/".join(folder[:prefix_length] for prefix_length in _SHELVES)
        storage.write_text(self.spark, f"{self.path}/commits/{prefix_path}/{folder}")

    def _newest_first(
        self,
        max_version: int | None = None,
        list_dir: Callable[[str], list[str]] | None = None,
    ) -> Iterator[_Commit]:
        """Iterate over commits up to ``max_version``, newest first, listing directories lazily."""
        list_dir = list_dir or partial(storage.list_names, self.spark)
        upper_bound = (
            "9" * _DIGITS if max_version is None else f"{max_version:0{_DIGITS}d}"
        )

        def walk_commits(folder: str) -> Iterator[_Commit]:
            for name in reversed(list_dir(folder)):
                if name[:_DIGITS] <= upper_bound:
                    is_prefix_dir = name.isdigit()
                    yield from (
                        walk_commits(f"{folder}/{name}")
                        if is_prefix_dir
                        else [_Commit.named(name)]
                    )

        return walk_commits(f"{self.path}/commits")

    def _live_commits(self, version: int | None = None) -> list[_Commit]:
        """Return the latest snapshot and subsequent commits up to ``version``, oldest first."""
        list_dir = cache(partial(storage.list_names, self.spark))
        commits = []
        while commit := next(self._newest_first(version, list_dir), None):
            commits.insert(0, commit)
            version = -1 if commit.kind == _SNAPSHOT else commit.since
        return commits

    def _load(self, commits: Sequence[_Commit]) -> DataFrame:
        storage_schema = StructType(
            [*self.schema.fields, StructField(_VERSION_COLUMN, LongType())]
        )
        folders = [f"{self.path}/data/{commit.folder}" for commit in commits]
        return files.read_parquet_dirs(self.spark, folders, storage_schema)
