"""A table catalog for plain Parquet folders: atomic publish and rerun-safe batches.

Plain Parquet has no transactions, so every write goes to a fresh folder and
becomes visible only when a commit record naming it is appended to
``<root>/_commits``.  One commit may name several tables, which makes writes
to those tables visible together (clean rows and dead letters, a fact and its
mark).  A record either *replaces* a part of a table or *appends* a segment
to it; a part is a whole table (``""``) or one batch id, so rerunning a batch
replaces its earlier output instead of duplicating it.

A catalog opened with ``upto`` sees the tables as they were after that commit, which is how readers stay
on a published version while loads go on.

Readers resolve the current folders from the commit log and read them with
``spark.read.parquet``; readers never see a half-written folder because the
folder is only named after Spark's job commit succeeded.  One writer per
warehouse root is assumed.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from larder.session import COMPRESSION

COMMIT_SCHEMA = T.StructType([
    T.StructField("commit_seq", T.LongType(), False),
    T.StructField("committed_at", T.TimestampType(), False),
    T.StructField("table_name", T.StringType(), False),
    T.StructField("part", T.StringType(), False),
    T.StructField("mode", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
])

REPLACE = "replace"
APPEND = "append"
DROP = "drop"


class TableCatalog:
    """Versioned tables under one warehouse root folder."""

    def __init__(self, spark: SparkSession, root: str, upto: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.upto = upto
        self._log: list[tuple] | None = None
        self._staged: set[str] = set()  # folders that this catalog wrote

    # Commit log -----------------------------------------------------------

    @property
    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def _entries(self) -> list[tuple]:
        """All commit records, read once and kept in step with our own commits."""
        if self._log is None:
            try:
                log = self.spark.read.schema(COMMIT_SCHEMA).parquet(self._commits_path)
                rows = (log if self.upto is None else log.filter(F.col("commit_seq") <= self.upto)).collect()
            except Exception as exc:
                if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                    raise
                rows = []
            self._log = [tuple(r) for r in rows]
        return self._log

    def last_commit(self) -> int:
        """Number of the latest commit; 0 before the first."""
        return max((e[0] for e in self._entries()), default=0)

    def commit(self, *commits: list[tuple[str, str, str, str]]) -> int:
        """Append commits naming ``(table, part, mode, path)`` changes each; returns the last one's number.

        Several commits given together are written at once and still numbered one by one.
        """
        if self.upto is not None:
            raise PermissionError("a catalog opened at an earlier commit is read-only")
        seq = self.last_commit()
        now = dt.datetime.now(dt.timezone.utc)
        rows = []
        for changes in commits:
            seq += 1
            rows += [(seq, now, t, p, m, path) for t, p, m, path in changes]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self._commits_path))
        self._entries().extend(rows)
        return seq

    def paths(self, table: str) -> list[str]:
        """Folders that make up the current state of ``table``."""
        by_part = self.part_paths(table)
        return [p for part in sorted(by_part) for p in by_part[part]]

    def exists(self, table: str) -> bool:
        return bool(self.part_paths(table))

    def tables(self) -> list[str]:
        """Names of the tables that exist."""
        return sorted(t for t in {e[2] for e in self._entries()} if self.exists(t))

    # Reads and writes -----------------------------------------------------

    def new_path(self, table: str) -> str:
        return f"{self.root}/{table}/{uuid.uuid4().hex}"

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """Current contents of ``table``; an empty frame when it has none."""
        paths = self.paths(table)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def stage(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Write ``df`` to a fresh folder of ``table`` without publishing it."""
        path = self.new_path(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path, compression=COMPRESSION)
        self._staged.add(path)
        return path

    def replace(self, table: str, df: DataFrame, part: str = "") -> str:
        """Write and publish ``df`` as the new contents of ``table`` (or of one part)."""
        path = self.stage(table, df)
        self.commit([(table, part, REPLACE, path)])
        return path

    def append(self, table: str, df: DataFrame, part: str = "") -> str:
        """Write and publish ``df`` as an added segment of ``table``."""
        path = self.stage(table, df)
        self.commit([(table, part, APPEND, path)])
        return path

    def part_paths(self, table: str) -> dict[str, list[str]]:
        """Current folders of ``table`` by part."""
        by_part: dict[str, list[str]] = {}
        for _, _, t, part, mode, path in sorted(self._entries(), key=lambda e: e[0]):
            if t != table:
                continue
            if mode == DROP:
                by_part = {}
            elif mode == REPLACE:
                by_part[part] = [path] if path else []
            else:
                by_part.setdefault(part, []).append(path)
        return by_part

    def drop(self, table: str) -> None:
        """Take ``table`` out of the catalog; its files go with the next clean-up."""
        if self.exists(table):
            self.commit([(table, "", DROP, "")])

    def clean_up(self, keep_commits: tuple[int, ...] = ()) -> int:
        """Delete folders that no current table names; returns their number.

        Only folders that this catalog wrote itself are deleted, and none that was
        current after one of ``keep_commits``.  Nothing is left to delete the second time.
        """
        used = {path for t in self.tables() for path in self.paths(t)}
        for seq in keep_commits:
            past = TableCatalog(self.spark, self.root, upto=seq)
            used |= {path for t in past.tables() for path in past.paths(t)}
        unused = {folder for folder in self._staged
                  if not any(path == folder or path.startswith(folder + "/") for path in used)}
        for folder in unused:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self._staged -= unused
        return len(unused)

    def stored_versions(self, table: str) -> int:
        """Folders of ``table`` on disk, current or not."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{table}")
        files = path.getFileSystem(self.spark._jsc.hadoopConfiguration())
        return len(files.listStatus(path)) if files.exists(path) else 0

    def compact(self, table: str, schema: T.StructType, files: int | None = None) -> int:
        """Rewrite each part of ``table`` that has several segments as one folder.

        Append-only tables (facts, dead letters, audit rows) gain a folder per
        load; compaction keeps reads to a few large files.  Parts stay parts,
        so a batch can still be replaced by its id afterwards.  The rows are
        unchanged and all swaps are one commit: readers see the old segments
        or the new folders, never both.  Returns the number of parts rewritten.
        """
        changes = []
        for part, paths in sorted(self.part_paths(table).items()):
            if len(paths) <= 1:
                continue
            rows = self.spark.read.schema(schema).parquet(*paths)
            if files:
                rows = rows.repartition(files)
            changes.append((table, part, REPLACE, self.stage(table, rows)))
        if changes:
            self.commit(changes)
        return len(changes)
