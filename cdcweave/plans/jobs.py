"""End-to-end capture jobs: each phase is one atomic batch on the lake.

Stream phase (per batch of poll cycles): shred the batch's change pages
once (entries persisted, reused by every consumer), append the audit, merge all
five stream dimensions in one plan, advance the per-pair offsets and the
registry offset, then commit. Catalogue phase: merge global and tenant
catalogue tables, advance the delta cursors and store the revision, then
commit. The two phases commit separately, progress is written last, and a
batch with nothing to apply writes nothing. Stream dimensions are stored as
ordered states (``operators.ordered``): a batch appends the keys it changes, and
readers combine what all batches appended.

Lake state lives under the cluster's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
import uuid
from typing import Protocol

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdcweave.operators import audit as audit_ops
from cdcweave.operators import ordered
from cdcweave.operators import progress as prog
from cdcweave.operators.shred import (
    entries_of_parsed,
    next_offsets_of_parsed,
    parse_pages,
    parse_paging,
    problems_of_parsed,
    registry_entries,
    registry_page_metadata,
    spread_pages,
    typed_entries,
)
from cdcweave.plans import catalogue as cat
from cdcweave.plans.lake import Lake, StopRequested
from cdcweave.plans.stream import (
    STATE_COLUMNS,
    STEP_TYPE,
    check_same_shape,
    data_cols,
    merge_keys_long,
    page_winners,
    stage_long,
    stored_long,
    table_view,
    touched_states,
    winner_states,
)
from cdcweave.session import shared_dir
from cdcweave.sources import Landed
from cdcweave.sources.landed import LANDED_SCHEMAS
from cdcweave.specs import CATALOGUE_CONTEXT, CATALOGUE_SPECS, STREAM_SPECS, TableSpec, validate_context, validate_specs

log = logging.getLogger("cdcweave")


class PriorTables(Protocol):
    """Lake state from before the first batch: saved offsets, the audit so far, the stored user table."""

    change_cursor: DataFrame
    change_audit: DataFrame
    user_dim: DataFrame

STREAM_DIMS_SCHEMA = "table_name string, customer_id bigint, k0 bigint, d0 string, is_deleted boolean"
REGISTRY_CURSOR_SCHEMA = "next_seq_offset bigint"
CATALOGUE_CURSOR_SCHEMA = "object_type string, next_updated_since timestamp"
REVISION_SCHEMA = "schema_revision bigint"


def states_schema(specs: tuple[TableSpec, ...] = STREAM_SPECS) -> str:
    """Columns of the stored states of stream dimensions, one row per key and batch that changed it."""
    origin = f"step: {STEP_TYPE}, tenant_id: bigint, change_id: bigint"
    keys = "".join(f"k{i} {c.spark_type().simpleString()}, " for i, c in enumerate(specs[0].keys))
    data = ", ".join(f"d{i}: {c.spark_type().simpleString()}" for i, c in enumerate(specs[0].data))
    return f"table_name string, customer_id bigint, {keys}upsert struct<{origin}, attrs: struct<{data}>>, last struct<{origin}, deleted: boolean>"


def new_lake(spark: SparkSession, name: str, stop_after_writes: int | None = None) -> Lake:
    """A fresh lake folder for one run under the shared folder."""
    return Lake(spark, f"{shared_dir(spark)}/cdcweave/{name}-{uuid.uuid4().hex[:12]}", stop_after_writes).create()


# ---------------------------------------------------------------- stream phase

class BadPagesError(RuntimeError):
    """A batch holds unusable pages; nothing of it is committed."""


def _bad_pages(problems: DataFrame) -> list[tuple]:
    return [tuple(r) for r in problems.groupBy("cycle_no", "reason").count().orderBy("cycle_no", "reason").collect()]


def refuse_bad_pages(problems: DataFrame, batch_id: int) -> None:
    """Raise if a batch has unusable pages; the message counts them by cycle and reason."""
    if bad := _bad_pages(problems):
        raise BadPagesError(f"batch {batch_id}: unusable pages (cycle, reason, pages) {bad}")


def stream_batch(lake: Lake, batch_id: int, L: PriorTables, feed: DataFrame, registry: DataFrame,
                 hold_registry: bool = False, specs: tuple[TableSpec, ...] = STREAM_SPECS,
                 payload_fields: tuple[str, str] = ("machine", "human")) -> bool:
    """Apply one batch of change pages; returns False (and writes nothing) when idle.

    ``specs`` are the tables to keep; they must agree in the types of their keys and
    attributes. ``payload_fields`` name the fields of an entry with its machine and its
    display payload.

    An unusable page (bad status, invalid JSON, non-integer ``nextOffset``) fails
    its cycle, which commits nothing; the batch's other cycles are applied, and the
    page is listed in ``bad_pages``. If no cycle is left, the batch fails before any
    write. Entries that the audit cannot take are kept in ``envelope_rejects``.
    ``hold_registry`` keeps the registry offset where it is (a pair was not
    drained), so the next cycle lists the pair again.
    """
    validate_specs(specs)
    check_same_shape(specs)
    paging = parse_paging(feed).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _stream_batch(lake, batch_id, L, feed, paging, registry, hold_registry, specs, payload_fields)
    finally:
        paging.unpersist()


def _stream_batch(lake: Lake, batch_id: int, L: PriorTables, feed: DataFrame, paging: DataFrame, registry: DataFrame,
                  hold_registry: bool, specs: tuple[TableSpec, ...], payload_fields: tuple[str, str]) -> bool:
    metrics = {}
    problems = problems_of_parsed(paging)
    if bad := _bad_pages(problems):
        failed = sorted({cycle for cycle, _, _ in bad})
        feed, paging, registry = (frame.where(~F.col("cycle_no").isin(failed)) for frame in (feed, paging, registry))
        if paging.isEmpty():
            raise BadPagesError(f"batch {batch_id}: unusable pages (cycle, reason, pages) {bad}")
        log.warning("batch %s: cycles %s have unusable pages and commit nothing: %s", batch_id, failed, bad)
        metrics["failed_cycles"] = len(failed)
    entries = typed_entries(entries_of_parsed(parse_pages(feed, *payload_fields), *payload_fields)).persist(StorageLevel.MEMORY_AND_DISK)
    held = [entries]
    try:
        # Registry pages are few and long: they are parsed once, by all cores.
        held.append(reg := registry_entries(spread_pages(registry)).persist(StorageLevel.MEMORY_AND_DISK))
        offsets = prog.page_offsets(next_offsets_of_parsed(paging), prog.registry_heads(reg))
        held.append(offsets := offsets.persist(StorageLevel.MEMORY_AND_DISK))
        moved = not offsets.where(F.col("progressed")).isEmpty()
        written = []
        # Counts over the persisted entries and winners: small aggregates of cached data.
        counts = entries.agg(F.count(F.lit(1)).alias("entries"), F.coalesce(F.max("cycle_no"), F.lit(0)).alias("last_cycle"),
                             F.count_if(audit_ops.is_well_formed()).alias("well_formed")).first().asDict()
        well_formed = counts.pop("well_formed")
        if counts["entries"]:
            # A page that landed twice counts once.
            malformed = 0 if well_formed == counts["entries"] else (
                entries.where(~audit_ops.is_well_formed()).select("fetch_id", "position").distinct().count())
            metrics.update(counts, malformed=malformed)
            settled = audit_ops.settled_keys(entries, lake.read_audit_keys(L.change_audit)).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(settled)
            audit = audit_ops.unsettled(entries, settled)
            winners = page_winners(stage_long(entries, specs), specs[0], keep=STATE_COLUMNS + data_cols(specs[0]))
            held.append(winners := winners.persist(StorageLevel.MEMORY_AND_DISK))
            # The list of customers is kept too, as it is counted before it is sent out.
            touched = winners.select("table_name", "customer_id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
            held.append(touched)
            stored = read_states(lake, L, specs, touched_by=touched)
            changed = ordered.news(winner_states(winners, specs[0]), stored, merge_keys_long(specs[0])).persist(StorageLevel.MEMORY_AND_DISK)
            held.append(changed)
            metrics["audited"] = audit_ops.unsettled_count(well_formed, settled)
            metrics.update({f"changed_{s.table}": 0 for s in specs})
            metrics.update({f"changed_{r.table_name}": r["count"] for r in changed.where("visible").groupBy("table_name").count().collect()})
            if metrics["audited"]:
                written.append("change_audit")
            if not changed.isEmpty():
                written.append("stream_states")

        prev_registry = lake.read_snapshot("registry_cursor", REGISTRY_CURSOR_SCHEMA)
        registry_moves, new_registry = False, None
        if not hold_registry and (moved or _full_registry_page(reg)):
            new_registry = prog.registry_offset_commit(registry_page_metadata(spread_pages(registry)), reg, offsets)
            held.append(new_registry := new_registry.persist(StorageLevel.MEMORY_AND_DISK))
            registry_moves = prev_registry is None or new_registry.exceptAll(prev_registry).count() > 0
        if not (written or moved or registry_moves):
            return False

        if "change_audit" in written:
            written += [table for table in lake.write_audit(batch_id, audit) if table not in written]
        if "stream_states" in written:
            lake.write_append(batch_id, "stream_states", changed.drop("visible"), ["customer_id"])
        if written:
            rejects = winners.where(F.col("reject_reason").isNotNull()).select(
                "table_name", "fetch_id", "position", "cycle_no", "customer_id",
                F.col("k0").alias("entity_key"), F.col("reject_reason").alias("reason"))
            metrics.update({f"poison_{s.table}": 0 for s in specs})
            metrics.update({f"poison_{r.table_name}": r["count"] for r in rejects.groupBy("table_name").count().collect()})
            lake.write_append(batch_id, "stream_rejects", rejects, ["table_name"])
            written.append("stream_rejects")
        if metrics.get("malformed"):
            lake.write_append(batch_id, "envelope_rejects", audit_ops.envelope_rejects(entries).dropDuplicates(["fetch_id", "position"]))
            written.append("envelope_rejects")
        if bad:
            lake.write_append(batch_id, "bad_pages", problems.distinct())
            written.append("bad_pages")
        if moved:
            prev_cursor = lake.read_snapshot("change_cursor", LANDED_SCHEMAS["change_cursor"], L.change_cursor)
            lake.write_snapshot(batch_id, "change_cursor", prog.offset_commit(prev_cursor, offsets))
            written.append("change_cursor")
        if registry_moves:
            lake.write_snapshot(batch_id, "registry_cursor", new_registry.coalesce(1))
            written.append("registry_cursor")
        log.info("batch %s: %s", batch_id, metrics)
        lake.commit(batch_id, "stream", written, metrics)
        return True
    finally:
        for frame in held:
            frame.unpersist()


def _full_registry_page(reg: DataFrame) -> bool:
    """Whether some cycle's registry rows fill a page, so that the offset moves even if all of them are stale."""
    return not reg.groupBy("cycle_no").count().where(F.col("count") >= 1000).isEmpty()


def cycle_batches(feed_pages: DataFrame, cycles_per_batch: int | None) -> list[tuple[int, int]]:
    """Cycle ranges, in order, one per batch (the cycle list is small: one row per poll cycle)."""
    cycles = sorted(r[0] for r in feed_pages.select("cycle_no").distinct().collect())
    if not cycles:
        return []
    if not cycles_per_batch:
        return [(cycles[0], cycles[-1])]
    return [(cycles[i], cycles[min(i + cycles_per_batch, len(cycles)) - 1])
            for i in range(0, len(cycles), cycles_per_batch)]


def run_stream(lake: Lake, L: Landed, ranges: list[tuple[int, int]]) -> None:
    """Apply the batches after the last committed one (batch ids are 1-based range indexes)."""
    done = lake.last_batch()
    for i, (lo, hi) in enumerate(ranges, start=1):
        if i <= done:
            continue
        in_range = (F.col("cycle_no") >= lo) & (F.col("cycle_no") <= hi)
        stream_batch(lake, i, L, L.feed_pages.where(in_range), L.registry_pages.where(in_range))


def _stored_log(lake: Lake) -> int:
    """The last batch whose logged states were moved into the stored dimensions."""
    return max((c["metrics"].get("log_stored", 0) for c in lake.commits()), default=0)


def store_logged_states(lake: Lake, specs: tuple[TableSpec, ...] = STREAM_SPECS) -> None:
    """Move the states that streams have logged into the stored dimensions, partitioned by customer.

    Streams log each micro-batch in a few files, whatever the number of its customers. Here a
    customer's folder is written once for all of them. Readers see the same rows before and after.
    """
    logged = lake.read_appended("state_log", states_schema(specs), after=_stored_log(lake))
    if logged is None:
        return
    last = lake.last_batch()
    lake.write_append(last + 1, "stream_states", ordered.combined(logged, merge_keys_long(specs[0])), ["customer_id"])
    lake.commit(last + 1, "store", ["stream_states"], {"log_stored": last})


def read_states(lake: Lake, L: PriorTables, specs: tuple[TableSpec, ...] = STREAM_SPECS, touched_by: DataFrame | None = None) -> DataFrame:
    """One state per key of the stream dimensions, of all keys or of the customers that some new events or states touch."""
    keys, schema = merge_keys_long(specs[0]), states_schema(specs)
    prior = stored_long({"user": L.user_dim}, specs)
    prior = lake.spark.createDataFrame([], schema) if prior is None else ordered.as_states(prior, keys, data_cols(specs[0]), STEP_TYPE)
    parts = lake.read_appended("state_log", schema, lake.read_appended("stream_states", schema, prior), after=_stored_log(lake))
    return ordered.combined(parts if touched_by is None else touched_states(parts, touched_by), keys)


def read_stream_dims(lake: Lake, L: PriorTables, writers: bool = False) -> DataFrame:
    """The stored rows of the built-in stream dimensions.

    With ``writers``, also the cycle, tenant and change id of each row's last upsert
    (``name_...``) and of its last upsert or tombstone (``last_...``), NULL where the row
    is older than the lake.
    """
    traced = [F.col(path).alias(f"{what}_{name}") for what, part in (("name", "upsert"), ("last", "last"))
              for name, path in (("cycle", f"{part}.step.cycle_no"), ("tenant_id", f"{part}.tenant_id"), ("change_id", f"{part}.change_id"))]
    dims = ordered.rows(read_states(lake, L), merge_keys_long(STREAM_SPECS[0]), traced if writers else [])
    return dims.withColumnsRenamed({"k0": "entity_id", "d0": "name"})


def read_table(lake: Lake, L: PriorTables, spec: TableSpec, specs: tuple[TableSpec, ...] = STREAM_SPECS) -> DataFrame:
    """The stored rows of one of the stream dimensions ``specs``, in its own columns."""
    return table_view(ordered.rows(read_states(lake, L, specs), merge_keys_long(spec)), spec)


def stream_capture_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Run the change-feed phase over everything landed as one batch; return the five dimensions."""
    L = Landed(spark, root)
    lake = new_lake(spark, "stream")
    run_stream(lake, L, cycle_batches(L.feed_pages, None))
    return read_stream_dims(lake, L)


def resume_after_stop(spark: SparkSession, root: str, cycles_per_batch: int = 10,
                      stop_after_writes: int = 6) -> DataFrame:
    """Capture in cycle batches, stop after a write mid-run, restart from what was committed.

    Returns the user dimension of the resumed run, which equals one
    uninterrupted run: a cut batch left nothing visible and committed
    batches are not applied again.
    """
    L = Landed(spark, root)
    resumed = resume_run(spark, root, cycles_per_batch, stop_after_writes)
    dims = read_stream_dims(resumed, L)
    return dims.where(F.col("table_name") == "user").select(
        "customer_id", F.col("entity_id").alias("user_id"), "name", "is_deleted")


def resume_run(spark: SparkSession, root: str, cycles_per_batch: int = 10, stop_after_writes: int = 6) -> Lake:
    """Run the stream phase in cycle batches, stop after a write, restart; the resumed lake."""
    L = Landed(spark, root)
    ranges = cycle_batches(L.feed_pages, cycles_per_batch)
    first = new_lake(spark, "resume", stop_after_writes=stop_after_writes)
    try:
        run_stream(first, L, ranges)
    except StopRequested:
        pass
    resumed = Lake(spark, first.base)
    run_stream(resumed, L, ranges)
    return resumed


# ---------------------------------------------------------------- catalogue phase

CATALOGUE_REJECTS_SCHEMA = ("object_type string, pull_id bigint, position int, cycle_no bigint, entity_id bigint, "
                            "missing array<string>")


def _adds_to(stored: DataFrame | None, new: DataFrame) -> bool:
    """Whether ``new`` has rows that ``stored`` lacks (merges never remove any)."""
    return stored is None or not new.exceptAll(stored.select(new.columns)).isEmpty()


def catalogue_batch(lake: Lake, batch_id: int, pulls: DataFrame, tenant_pulls: DataFrame,
                    registry: DataFrame) -> bool:
    """Apply one batch of catalogue and tenant pulls; returns False, with nothing written, when nothing changes.

    Entities that cannot be merged go to a quarantine table; the commit record counts them by type.
    Pulls are few and their bodies long, and every table looks at them: they are spread over all
    cores and kept.
    """
    held = [spread_pages(frame).persist(StorageLevel.MEMORY_AND_DISK) for frame in (pulls, tenant_pulls, registry)]
    try:
        return _catalogue_batch(lake, batch_id, *held)
    finally:
        for frame in held:
            frame.unpersist()


def _catalogue_batch(lake: Lake, batch_id: int, pulls: DataFrame, tenant_pulls: DataFrame, registry: DataFrame) -> bool:
    present = {r[0] for r in pulls.select("object_type").distinct().collect()}
    has_tenants = not tenant_pulls.isEmpty()
    if not present and not has_tenants:
        return False
    written = []
    for spec in CATALOGUE_SPECS:
        # Only types pulled in this batch change; readers take other tables from earlier batches.
        if (spec.per_tenant and not has_tenants) or (not spec.per_tenant and spec.object_type not in present):
            continue
        schema = spec.schema().simpleString()[len("struct<"):-1].replace(":", " ")
        stored = lake.read_snapshot(spec.table, schema)
        source = tenant_pulls if spec.per_tenant else pulls
        merged = cat.capture_catalogue(source, spec, stored)
        if not _adds_to(stored, merged):
            continue
        lake.write_snapshot(batch_id, spec.table, merged, ["customer_id"] if spec.scoped else None)
        written.append(spec.table)
    prev_cursor = lake.read_snapshot("catalogue_cursor", CATALOGUE_CURSOR_SCHEMA)
    cursor = cat.cursor_commit(pulls)
    if prev_cursor is not None:
        cursor = prev_cursor.unionByName(cursor).groupBy("object_type").agg(
            F.max("next_updated_since").alias("next_updated_since"))
    if _adds_to(prev_cursor, cursor):
        lake.write_snapshot(batch_id, "catalogue_cursor", cursor)
        written.append("catalogue_cursor")
    rev = cat.revision_commit(registry)
    prev_rev = lake.read_snapshot("catalogue_revision", REVISION_SCHEMA)
    if prev_rev is None and rev.where(F.col("schema_revision").isNotNull()).isEmpty():
        rev = None
    if prev_rev is not None:
        both = prev_rev.select("schema_revision", F.lit(0).alias("o")).unionByName(
            rev.select("schema_revision", F.lit(1).alias("o")))
        rev = both.agg(F.max_by("schema_revision", F.when(F.col("schema_revision").isNotNull(), F.col("o")))
                       .alias("schema_revision"))
    if rev is not None and _adds_to(prev_rev, rev):
        lake.write_snapshot(batch_id, "catalogue_revision", rev.coalesce(1))
        written.append("catalogue_revision")
    rejects = cat.catalogue_rejects(pulls, tenant_pulls).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        # A batch that changes no table still has to be written if it pulled an entity that is not in quarantine yet.
        if not written:
            entity = ["object_type", "entity_id", "missing"]
            known = lake.read_appended("catalogue_rejects", CATALOGUE_REJECTS_SCHEMA, rejects.limit(0))
            if rejects.select(entity).subtract(known.select(entity)).isEmpty():
                return False
        metrics = {f"poison_{r.object_type}": r["count"] for r in rejects.groupBy("object_type").count().collect()}
        lake.write_append(batch_id, "catalogue_rejects", rejects)
    finally:
        rejects.unpersist()
    lake.commit(batch_id, "catalogue", [*written, "catalogue_rejects"], metrics)
    return True


def read_catalogue_dims(lake: Lake) -> DataFrame:
    parts = []
    for spec in CATALOGUE_SPECS:
        schema = spec.schema().simpleString()[len("struct<"):-1].replace(":", " ")
        df = lake.read_snapshot(spec.table, schema, lake.spark.createDataFrame([], schema))
        parent = spec.data[1].name if len(spec.data) > 1 else None
        parts.append(df.select(
            F.lit(spec.table).alias("table_name"),
            (F.col("customer_id") if spec.scoped else F.lit(None).cast("bigint")).alias("customer_id"),
            F.col(spec.key_names[0]).alias("entity_id"), F.col("name"),
            (F.col(parent) if parent else F.lit(None).cast("bigint")).alias("parent_id"), "is_deleted"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def catalogue_capture_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Run the catalogue phase over everything landed as one batch; return the five catalogue tables."""
    validate_context(CATALOGUE_CONTEXT)
    L = Landed(spark, root)
    lake = new_lake(spark, "catalogue")
    catalogue_batch(lake, 1, L.catalogue_pulls, L.tenant_pulls, L.registry_pages)
    return read_catalogue_dims(lake)


def catalogue_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Run the catalogue phase over everything landed; return the entities it put in quarantine."""
    L = Landed(spark, root)
    lake = new_lake(spark, "catalogue")
    catalogue_batch(lake, 1, L.catalogue_pulls, L.tenant_pulls, L.registry_pages)
    return lake.read_appended("catalogue_rejects", CATALOGUE_REJECTS_SCHEMA, spark.createDataFrame([], CATALOGUE_REJECTS_SCHEMA))


def sync_run_once(spark: SparkSession, root: str) -> DataFrame:
    """Both capture phases once over everything landed, stream first; per-table row counts."""
    L = Landed(spark, root)
    lake = new_lake(spark, "once")
    run_stream(lake, L, cycle_batches(L.feed_pages, None))
    catalogue_batch(lake, lake.last_batch() + 1, L.catalogue_pulls, L.tenant_pulls, L.registry_pages)
    dims = read_stream_dims(lake, L).select("table_name", "is_deleted").unionByName(
        read_catalogue_dims(lake).select("table_name", "is_deleted"))
    return dims.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows"),
                                          F.count_if(~F.col("is_deleted")).alias("live"),
                                          F.count_if("is_deleted").alias("deleted"))


def declare_tables(spark: SparkSession, root: str) -> DataFrame:
    """Validate the declared tables and create the missing ones with their schemas.

    Tables already present in ``root`` (the stored user dimension) are
    checked against their declared schema and kept; the others are created
    empty in a fresh lake. One row per table with its DDL.
    """
    validate_specs(STREAM_SPECS)
    validate_specs(CATALOGUE_SPECS)
    L = Landed(spark, root)
    lake = new_lake(spark, "declare")
    existing = {"user": L.user_dim}
    rows = []
    for spec in STREAM_SPECS + CATALOGUE_SPECS:
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in spec.schema().fields)
        src = spec.entity_type or spec.object_type
        if spec.table in existing:
            df = existing[spec.table]
            want = {f.name: f.dataType for f in spec.schema().fields}
            have = {f.name: f.dataType for f in df.schema.fields}
            if want != have:
                raise ValueError(f"{spec.table}: stored schema {have} does not match declaration {want}")
            rows.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(spec.table).alias("table_name"), F.lit(src).alias("source"), F.lit(ddl).alias("ddl"),
                F.lit(False).alias("created"), "rows"))
        else:
            empty = spark.createDataFrame([], spec.schema())
            lake.write_snapshot(0, spec.table, empty, ["customer_id"] if spec.scoped else None)
            rows.append(spark.createDataFrame([(spec.table, src, ddl, True, 0)],
                                              "table_name string, source string, ddl string, created boolean, rows bigint"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
