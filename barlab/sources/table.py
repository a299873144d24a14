"""Keyed Parquet tables that support appends, upserts and deletes.

Parquet has no keys or transactions, and overwriting files loses rows if a job fails midway.
Each write is therefore staged in a hidden directory and renamed to ``commit=N``, the next number after
the commits the job read. If another job has taken that number, the write fails and is cleaned up. This
requires storage with atomic directory renames, such as HDFS or a POSIX file system.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from barlab.functions.formulas import with_columns, project, aggregate_by
from barlab.runtime import create_local_df
from barlab.sources import folders
from barlab.sources.outputs import FINISHED, write_parquet
from barlab.sources.schemas import column_names


class CommitSegment(NamedTuple):
    """The directory holding the rows for one commit, change type and partition."""

    commit: int
    kind: str
    partition: str

    @property
    def folder(self) -> str:
        """The segment's path relative to the table root."""
        return f"commit={self.commit}/change={self.kind}{self.partition}"


class CommitHistory(NamedTuple):
    """Completed commits with their source positions and sorted segments."""

    positions: dict[int, int | None]
    pieces: list[CommitSegment]
    next_commit: int

    def in_force(self) -> list[CommitSegment]:
        """Return the active segments: those from each partition's last compaction onward."""
        last_compaction = {
            segment.partition: segment.commit
            for segment in self.pieces
            if segment.kind == "base"
        }
        return [
            segment
            for segment in self.pieces
            if segment.commit >= last_compaction.get(segment.partition, 0)
        ]


@dataclass(frozen=True)
class Table:
    """A merge-on-read table at ``location``. ``partitions`` maps partition columns to SQL expressions.

    Each row is written with a ``change`` type. An ``insert`` only adds a row. An ``update`` also
    supersedes rows with the same key in earlier commits, and a ``delete`` is a tombstone for them.
    ``base`` rows are written by compaction and replace all earlier data in their partition.
    """

    spark: SparkSession
    location: str
    schema: str
    key: tuple[str, ...]
    partitions: Mapping[str, str] = field(default_factory=dict)
    pinned_at: CommitHistory | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        """The column names declared in the schema."""
        return column_names(self.schema)

    def create(self) -> "Table":
        """Create an empty table if it does not exist."""
        folders.make_dirs(self.spark, self.location)
        return self

    def pinned(self) -> "Table":
        """Return a snapshot of the table for a single read-modify-write operation.

        Later commits are not visible, and writing raises ``ConcurrentWriteError`` if any exist.
        """
        return replace(self, pinned_at=self._history())

    def read(self, where: str | Column = "true") -> DataFrame:
        """Read the current rows. ``where`` may filter on partitions and columns that are immutable per key."""
        return self.read_with_origin(where).selectExpr(*self.columns)

    def read_with_origin(self, where: str | Column = "true") -> DataFrame:
        """Read the current rows with the ``commit`` and ``change`` type that wrote them.

        ``changed_in`` is the commit that inserted or last updated the row; compaction preserves it.
        """
        return self._resolve(self._history().in_force(), where)

    def changes_since(self, version: int) -> DataFrame:
        """Return all rows changed after ``version``, including deletes.

        If a partition's directories up to that version have been removed, all its compacted rows count as changed.
        """
        segments = self._history().pieces
        retained_partitions = {
            segment.partition for segment in segments if segment.commit <= version
        }
        later_segments = (segment for segment in segments if segment.commit > version)
        changed_segments = [
            s
            for s in later_segments
            if s.kind != "base" or s.partition not in retained_partitions
        ]
        return self._scan(changed_segments).selectExpr(*self.columns, "change")

    def version(self) -> int:
        """Return the latest completed commit number, or 0 if there are no commits."""
        return max(self._history().positions, default=0)

    def position(self) -> int | None:
        """Return the latest committed source position, such as a streaming batch ID."""
        return max(set(self._history().positions.values()) - {None}, default=None)

    def append(self, df: DataFrame, position: int | None = None) -> None:
        """Append rows. The caller must ensure their keys are new by reading the ``pinned`` table."""
        self.commit(with_columns(df, change="'insert'"), position)

    def commit(self, changes_df: DataFrame, position: int | None = None) -> None:
        """Atomically apply rows with a ``change`` column. Nothing is applied on failure or write conflict.

        Changes at or before the last committed ``position`` are treated as a replay and ignored.
        """
        snapshot = self.pinned()
        if (
            position is None
            or snapshot.position() is None
            or position > snapshot.position()
        ):
            snapshot._write(changes_df, position)

    def compact(self, min_commits: int = 2) -> None:
        """Compact only the partitions with at least ``min_commits`` active commits."""
        snapshot = self.pinned()
        segments = snapshot._history().in_force()
        commit_counts = Counter(
            partition for _, partition in {(s.commit, s.partition) for s in segments}
        )
        if to_compact := [
            segment
            for segment in segments
            if commit_counts[segment.partition] >= min_commits
        ]:
            snapshot._write(
                with_columns(snapshot._resolve(to_compact), change="'base'"),
                snapshot.position(),
                "changed_in",
            )

    def superseded_folders(self) -> list[str]:
        """List the directories made obsolete by compaction, in the order they must be deleted."""
        history = self._history()
        active_segments = set(history.in_force())
        last_compaction = max(
            (segment.commit for segment in active_segments if segment.kind == "base"),
            default=0,
        )
        unused_commits = {n for n in history.positions if n < last_compaction} - {
            s.commit for s in active_segments
        }
        obsolete = {(commit, f"commit={commit}") for commit in unused_commits}
        obsolete |= {
            (s.commit, s.folder)
            for s in set(history.pieces) - active_segments
            if s.commit not in unused_commits
        }
        return [f"{self.location}/{folder}" for _, folder in sorted(obsolete)]

    def _write(
        self, changes_df: DataFrame, position: int | None, *extra_cols: str
    ) -> None:
        commit_path = f"{self.location}/commit={self._history().next_commit}"
        partition_cols = ["change", *self.partitions]
        data_cols = [name for name in self.columns if name not in self.partitions]
        output_df = project(
            changes_df, *data_cols, *extra_cols, "change", **self.partitions
        )
        with folders.staging(self.spark, self.location) as staging_path:
            write_parquet(
                output_df.sortWithinPartitions(*partition_cols, *self.key),
                staging_path,
                partition_cols,
            )
            folders.touch(
                self.spark,
                f"{staging_path}/{FINISHED}{'' if position is None else f'_{position}'}",
            )
            folders.rename_exclusive(self.spark, staging_path, commit_path)

    def _history(self) -> CommitHistory:
        if self.pinned_at:
            return self.pinned_at
        if not folders.exists(self.spark, self.location):
            raise FileNotFoundError(f"There is no table at {self.location}")
        entries_by_commit = defaultdict(list)
        for commit, name in self._list("*"):
            entries_by_commit[commit].append(name)
        positions = {
            commit: int(marker[1]) if marker[1] else None
            for commit, names in entries_by_commit.items()
            for name in names
            if (marker := re.fullmatch(rf"{FINISHED}(?:_(\d+))?", name))
        }
        segments = []
        for commit, path in self._list("change=*" + "/*" * len(self.partitions)):
            change_type, partition = re.fullmatch(r"change=(\w+)(.*)", path).groups()
            if re.findall(r"/(\w+)=", partition) != list(self.partitions):
                raise ValueError(
                    f"The table at {self.location} is not laid out by {list(self.partitions)}"
                )
            if commit in positions:
                segments.append(CommitSegment(commit, change_type, partition))
        return CommitHistory(
            positions, sorted(segments), max(entries_by_commit, default=0) + 1
        )

    def _list(self, pattern: str) -> list[tuple[int, str]]:
        """Glob ``pattern`` in each commit directory and return (commit number, relative path) pairs."""
        paths = folders.glob_paths(self.spark, f"{self.location}/commit=*/{pattern}")
        matches = (re.fullmatch(r".*/commit=(\d+)/(.*)", path) for path in paths)
        return [(int(match[1]), match[2]) for match in matches]

    def _resolve(
        self, segments: Sequence[CommitSegment], where: str | Column = "true"
    ) -> DataFrame:
        """Merge ``segments``, dropping rows superseded by a later update or delete among them."""
        scanned_df = self._scan(segments).filter(where)
        df = scanned_df.filter("change <> 'delete'")
        later_segments = (
            segment for segment in segments if segment.commit > segments[0].commit
        )
        if revision_commits := [
            segment.commit
            for segment in later_segments
            if segment.kind in ("update", "delete")
        ]:
            revisions_df = scanned_df.filter(
                f"commit >= {revision_commits[0]} AND change IN ('update', 'delete')"
            )
            latest_revisions_df = aggregate_by(
                revisions_df, self.key, revised_in="max(commit)"
            )
            older_df = df.filter(f"commit < {revision_commits[-1]}").join(
                latest_revisions_df, list(self.key), "left"
            )
            current_df = older_df.filter(
                "revised_in IS NULL OR commit >= revised_in"
            ).drop("revised_in")
            df = current_df.unionByName(df.filter(f"commit >= {revision_commits[-1]}"))
        return project(
            df,
            *self.columns,
            "commit",
            "change",
            changed_in="coalesce(changed_in, commit)",
        )

    def _scan(self, segments: Sequence[CommitSegment]) -> DataFrame:
        schema = f"{self.schema}, changed_in INT, commit INT, change STRING"
        if not segments:
            return with_columns(
                create_local_df(self.spark, [], schema), **self.partitions
            )
        paths = (f"{self.location}/{segment.folder}" for segment in segments)
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.location)
            .parquet(*paths)
        )
