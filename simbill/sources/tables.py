"""Typed tables stored as Parquet with atomic changes and repeatable deliveries.

A plain Parquet overwrite deletes the old files before the new ones exist, so
a failed or stopped load leaves a partial or empty table. Here every write
goes to a fresh folder, and only a commit record -- one small JSON file
appended to the store's commit log after the data is complete -- makes it
visible. Several tables change together when their records are in one file.

A table is what its live commits hold: a ``replace`` starts it anew, an
``append`` adds to it, and a ``compact`` stands for earlier commits that it
``drops``. A stopped write leaves an unreferenced folder behind and the rerun
simply writes a new one; nothing needs cleaning up by hand.

Commits carry the names of the deliveries they hold, so a delivery that a table
already has is not taken in again. Replacing the table forgets them.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMIT_LOG = "commit_log"
#: Starts the name of every written folder.
VERSION = "store_version"

LOG_SCHEMA = (
    "seq string, table string, kind string, path string, rows bigint, max_id bigint, batches array<string>, drops array<string>, committed_at string"
)

#: Files below this size are small. Compaction aims at twice the size.
SMALL_FILE = 64 << 20


@dataclass(frozen=True)
class Commit:
    seq: str
    table: str
    kind: str
    path: str
    rows: int
    max_id: int | None
    batches: tuple[str, ...] = ()
    drops: tuple[str, ...] = ()


class TableStore:
    """Tables under one root folder, resolved through the commit log."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def log_path(self) -> str:
        return f"{self.root}/{COMMIT_LOG}"

    def commits(self, table: str) -> list[Commit]:
        """Commits of one table in commit order (metadata only, a few rows)."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).json(self.log_path)
            rows = log.where(F.col("table") == table).orderBy("seq").collect()
        except Exception as err:  # no log yet means no commits
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return []
            raise
        return [Commit(r.seq, r.table, r.kind, r.path, r.rows, r.max_id, tuple(r.batches), tuple(r.drops)) for r in rows]

    def live_commits(self, table: str, staged: Iterable[Commit] = ()) -> list[Commit]:
        """The commits that make up the table, as if ``staged`` ones were committed."""
        live: list[Commit] = []
        for c in [*self.commits(table), *(c for c in staged if c.table == table)]:
            live = [] if c.kind == "replace" else [x for x in live if x.seq not in c.drops]
            live.append(c)
        return live

    def exists(self, table: str) -> bool:
        return bool(self.live_commits(table))

    def read(self, table: str, staged: Iterable[Commit] = ()) -> DataFrame:
        """The table's rows through one scan, however many commits it has."""
        live = self.live_commits(table, staged)
        if not live:
            raise ValueError(f"table {table} has no committed data under {self.root}")
        return self._scan(live)

    def _scan(self, commits: list[Commit]) -> DataFrame:
        # Folders named like partitions can be read together, partitioned layouts included.
        return self.spark.read.option("basePath", f"{self.root}/{commits[0].table}").parquet(*(c.path for c in commits)).drop(VERSION)

    def max_id(self, table: str) -> int | None:
        ids = [c.max_id for c in self.live_commits(table) if c.max_id is not None]
        return max(ids) if ids else None

    def batches(self, table: str) -> set[str]:
        """Names of the deliveries that the table holds."""
        return {x for c in self.live_commits(table) for x in c.batches}

    def stage(
        self,
        table: str,
        df: DataFrame,
        kind: str = "replace",
        batches: Iterable[str] = (),
        id_col: str | None = None,
        partition_by: list[str] | None = None,
        sort_within: list[str] | None = None,
        drops: Iterable[str] = (),
    ) -> Commit:
        """Write ``df`` in full, without changing the table until the commit is made.

        The data is read back for its row count and largest id.
        """
        if kind not in ("replace", "append", "compact"):
            raise ValueError(f"unknown write kind {kind}")
        seq = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{table}/{VERSION}={seq}"
        writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = writer_df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        written = self.spark.read.parquet(path)
        if id_col:
            stats = written.agg(F.count("*").alias("n"), F.max(id_col).alias("m")).first()
            rows, max_id = int(stats.n), (None if stats.m is None else int(stats.m))
        else:
            rows, max_id = written.count(), None
        return Commit(seq, table, kind, path, rows, max_id, tuple(batches), tuple(drops))

    def commit(self, staged: Iterable[Commit]) -> None:
        """Make staged writes visible, all of them at once."""
        now = dt.datetime.now(dt.timezone.utc).isoformat()
        records = [(c.seq, c.table, c.kind, c.path, c.rows, c.max_id, list(c.batches), list(c.drops), now) for c in staged]
        self.spark.createDataFrame(records, LOG_SCHEMA).coalesce(1).write.mode("append").json(self.log_path)

    def write(self, table: str, df: DataFrame, kind: str = "replace", batch: str | None = None, **how) -> Commit:
        """Write ``df`` as the table's new contents (``replace``) or in addition to them (``append``)."""
        commit = self.stage(table, df, kind, [batch] if batch else [], **how)
        self.commit([commit])
        return commit

    def row_count(self, table: str, staged: Iterable[Commit] = ()) -> int:
        return sum(c.rows for c in self.live_commits(table, staged))

    def compact(self, table: str, small: int = SMALL_FILE) -> Commit | None:
        """Merge the commits that hold small files into few files of about twice that size.

        Readers see the old files or the new ones. Rows, deliveries and largest id stay
        as they are. With one small file at most there is nothing to do, and partitioned
        layouts are left alone.
        """
        live = {c.path.split("/")[-1]: c for c in self.live_commits(table)}
        folder = F.element_at(F.split("path", "/"), -2)
        files = self.spark.read.format("binaryFile").load([c.path for c in live.values()]).where(F.col("path").endswith(".parquet"))
        sizes = files.groupBy(folder.alias("folder")).agg(F.sum("length").alias("bytes"), F.count(F.when(F.col("length") < small, 1)).alias("n_small")).where("n_small > 0").collect()
        if sum(r.n_small for r in sizes) <= 1:
            return None
        old = [live[r.folder] for r in sizes]
        rows = self._scan(old).repartition(max(1, sum(r.bytes for r in sizes) // (2 * small)))
        merged = self.stage(table, rows, "compact", sorted({x for c in old for x in c.batches}), drops=[c.seq for c in old])
        merged = replace(merged, max_id=max((c.max_id for c in old if c.max_id is not None), default=None))
        self.commit([merged])
        return merged
