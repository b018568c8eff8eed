"""Batch-atomic lake layout on plain Parquet.

Each batch writes its outputs into fresh ``batch=<id>`` folders, in
overwrite mode, and only then writes a one-row commit record. Readers look
at the commit records only: a table's current state is the snapshot of
the latest committed batch that wrote it, and the audit log is the union
of the audit rows of committed batches. So a batch cut short leaves no
visible trace, and a retry simply overwrites its own folders.

This assumes one writer per lake. Users with a row-level table format can
hand the merged changes to ``DataFrame.mergeInto`` instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cdcweave.operators.audit import AUDIT_KEY

COMMIT_SCHEMA = ("batch_id bigint, phase string, written array<string>, metrics map<string, bigint>, "
                 "committed_at timestamp")

AUDIT_KEY_SCHEMA = "customer_id bigint, tenant_id bigint, change_id bigint"
#: Tasks per core that a partitioned write is dealt over.
WRITE_TASKS_PER_CORE = 4


class StopRequested(RuntimeError):
    """Raised by a lake configured to stop after a number of writes (crash drills)."""


@dataclass
class Lake:
    spark: SparkSession
    base: str
    stop_after_writes: int | None = None
    writes: int = field(default=0)
    _log: list[dict] | None = field(default=None, repr=False)

    def _path(self, *parts: str) -> str:
        return "/".join([self.base.rstrip("/"), *parts])

    def _tick(self) -> None:
        self.writes += 1
        if self.stop_after_writes is not None and self.writes >= self.stop_after_writes:
            raise StopRequested(f"stopped after write {self.writes}")

    # ------------------------------------------------------------ commit records

    def create(self) -> Lake:
        """Start an empty commit log (an empty batch 0), so reading it never fails."""
        empty = self.spark.createDataFrame([], "phase string, written array<string>, metrics map<string, bigint>, "
                                               "committed_at timestamp")
        empty.coalesce(1).write.mode("overwrite").parquet(self._path("_commits", "batch_id=0"))
        return self

    def commits(self) -> list[dict]:
        """All commit records, oldest first (one small row per committed batch).

        They are read once and kept until this lake commits again.
        """
        if self._log is None:
            self._log = self._read_log()
        return self._log

    def _read_log(self) -> list[dict]:
        path = self._path("_commits")
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(path).collect()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        return sorted((r.asDict() for r in rows), key=lambda r: r["batch_id"])

    def last_batch(self) -> int:
        c = self.commits()
        return c[-1]["batch_id"] if c else 0

    def snapshot_batch(self, table: str) -> int | None:
        latest = None
        for c in self.commits():
            if table in (c["written"] or []):
                latest = c["batch_id"]
        return latest

    def commit(self, batch_id: int, phase: str, written: list[str], metrics: dict[str, int] | None = None) -> None:
        """Make a batch visible. Written last, after every output of the batch.

        ``metrics`` (reject counts and the like) are kept with the commit record.
        """
        rec = self.spark.createDataFrame(
            [(batch_id, phase, written, {k: int(v) for k, v in (metrics or {}).items()})],
            "batch_id bigint, phase string, written array<string>, metrics map<string, bigint>")
        rec = rec.withColumn("committed_at", F.current_timestamp())
        rec.coalesce(1).write.mode("overwrite").parquet(self._path("_commits", f"batch_id={batch_id}"))
        self._log = None
        self._tick()

    # ------------------------------------------------------------ snapshots

    def write_snapshot(self, batch_id: int, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write a batch's rows of ``table``.

        Partitioned writes are dealt out by ranges of the partition columns and the
        columns after them: all cores write folders at once, however small the rows
        are together, each folder gets few files, and a large one is split over
        several tasks. Rows are sorted within tasks so each keeps one open file
        and files carry tight per-column statistics.

        Tasks move their own files into place (the committer's version 2). Nothing
        reads a batch before its commit record, so it need not appear in one step, and
        the driver does not move the files of every folder one by one.
        """
        if partition_by:
            order = [*partition_by, *[c for c in df.columns if c not in partition_by][:2]]
            tasks = WRITE_TASKS_PER_CORE * self.spark.sparkContext.defaultParallelism
            df = df.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
        w = df.write.mode("overwrite").option("mapreduce.fileoutputcommitter.algorithm.version", "2")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self._path(table, f"batch={batch_id}"))
        self._tick()

    def read_snapshot(self, table: str, schema: str | StructType, initial: DataFrame | None = None) -> DataFrame | None:
        """Latest committed snapshot of ``table``; ``initial`` when none was committed yet.

        A committed snapshot whose folder is gone is an error: read as empty, it
        would be merged into and stored as a table that lost its rows.
        """
        b = self.snapshot_batch(table)
        if b is None:
            return initial
        return self.spark.read.schema(schema).parquet(self._path(table, f"batch={b}"))

    # ------------------------------------------------------------ append-only tables

    def write_append(self, batch_id: int, table: str, df: DataFrame, partition_by: list[str] | None = None) -> None:
        """Write the rows a batch appends to ``table`` (visible once the batch commits)."""
        self.write_snapshot(batch_id, table, df, partition_by)

    def read_written(self, batch_id: int, table: str, schema: str) -> DataFrame:
        """The rows that a batch wrote to ``table``, which need not be committed yet."""
        return self.spark.read.schema(schema).parquet(self._path(table, f"batch={batch_id}"))

    def read_appended(self, table: str, schema: str, initial: DataFrame | None = None, after: int = 0) -> DataFrame | None:
        """``initial`` plus the rows every committed batch (``after`` the given one) appended to ``table``.

        One scan reads all batches, so the plan does not grow with their number.
        """
        paths = [self._path(table, f"batch={c['batch_id']}") for c in self.commits() if table in (c["written"] or []) and c["batch_id"] > after]
        if not paths:
            return initial
        cols = [f.name for f in self.spark.createDataFrame([], schema).schema]
        appended = self.spark.read.schema(schema).option("basePath", self._path(table)).parquet(*paths).select(*cols)
        return appended if initial is None else initial.unionByName(appended)

    def write_audit(self, batch_id: int, df: DataFrame) -> list[str]:
        """Append audit rows, partitioned by customer, and their keys; returns the tables written.

        The keys are kept apart in a few files, so that a later batch finds out what was
        audited without opening every customer's folder of every batch. ``df`` is used twice.
        """
        self.write_append(batch_id, "audit_keys", df.select(*AUDIT_KEY))
        self.write_append(batch_id, "change_audit", df, ["customer_id"])
        return ["change_audit", "audit_keys"]

    def read_audit(self, schema: str, initial: DataFrame | None = None) -> DataFrame | None:
        """Prior audit plus the audit rows of every committed batch."""
        return self.read_appended("change_audit", schema, initial)

    def read_audit_keys(self, initial: DataFrame | None = None) -> DataFrame | None:
        """Pair and change id of the prior audit's rows and of those of every committed batch."""
        keys = None if initial is None else initial.select(*AUDIT_KEY)
        if any("change_audit" in (c["written"] or []) and "audit_keys" not in c["written"] for c in self.commits()):
            return self.read_appended("change_audit", AUDIT_KEY_SCHEMA, keys)  # a lake with batches from before keys were kept
        return self.read_appended("audit_keys", AUDIT_KEY_SCHEMA, keys)
